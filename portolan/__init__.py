"""portolan: a Spark warehouse for visitor-arrival records.

It turns raw admission records, city-by-race demographics, an airport
listing and a codebook table into a small star schema (arrivals,
demographics, airports and a monthly fact), checks the fact's quality and
answers questions about ports, origins, gender, visas, ages and stays.

Every job is a DataFrame-to-DataFrame function that Spark plans and runs;
the driver only builds plans and reads back values bounded by the code sets
or the table layout (codebook size, bucket ids of keyed upserts).
"""

__version__ = "0.1.0"
