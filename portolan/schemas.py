"""Declared schemas of the raw inputs and the stored tables."""

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw admission records: 28 columns in file order.
ARRIVAL_RECORDS = _struct(
    ("cicid", _D), ("i94yr", _D), ("i94mon", _D), ("i94cit", _D), ("i94res", _D),
    ("i94port", _S), ("arrdate", _D), ("i94mode", _D), ("i94addr", _S), ("depdate", _D),
    ("i94bir", _D), ("i94visa", _D), ("count", _D), ("dtadfile", _S), ("visapost", _S),
    ("occup", _S), ("entdepa", _S), ("entdepd", _S), ("entdepu", _S), ("matflag", _S),
    ("biryear", _D), ("dtaddto", _S), ("gender", _S), ("insnum", _S), ("airline", _S),
    ("admnum", _D), ("fltno", _S), ("visatype", _S),
)
ARRIVAL_COLUMNS = ARRIVAL_RECORDS.fieldNames()

CITY_DEMOGRAPHICS = _struct(
    ("city", _S), ("state", _S), ("median_age", _D), ("male_population", _L),
    ("female_population", _L), ("total_population", _L), ("veterans", _L),
    ("foreign_born", _L), ("average_household_size", _D), ("state_code", _S),
    ("race", _S), ("race_count", _L),
)

AIRPORT_LISTING = _struct(
    ("ident", _S), ("type", _S), ("name", _S), ("elevation_ft", _S), ("continent", _S),
    ("iso_country", _S), ("iso_region", _S), ("municipality", _S), ("gps_code", _S),
    ("iata_code", _S), ("local_code", _S), ("coordinates", _S),
)

CODE_LOOKUP = _struct(("section", _S), ("entry_key", _S), ("entry_value", _S))

RAW_SCHEMAS = {
    "arrival_records": ARRIVAL_RECORDS,
    "city_demographics": CITY_DEMOGRAPHICS,
    "airport_listing": AIRPORT_LISTING,
    "code_lookup": CODE_LOOKUP,
}

# Header names of the semicolon-separated demographics delivery, mapped to
# our column names. The file is read by header name, so extra or reordered
# columns do not matter.
DEMOGRAPHICS_CSV_HEADERS = {
    "City": "city",
    "State": "state",
    "Median Age": "median_age",
    "Male Population": "male_population",
    "Female Population": "female_population",
    "Total Population": "total_population",
    "Number of Veterans": "veterans",
    "Foreign-born": "foreign_born",
    "Average Household Size": "average_household_size",
    "State Code": "state_code",
    "Race": "race",
    "Count": "race_count",
}

# Stored tables.
ARRIVALS = _struct(
    ("id", _I), ("year", _I), ("month", _I), ("origin_country", _S), ("city_code", _S),
    ("city", _S), ("state_code", _S), ("State", _S),
)

ARRIVALS_WIDE = _struct(
    ("id", _I), ("year", _I), ("month", _I), ("origin_code", _S), ("origin_country", _S),
    ("city_code", _S), ("city", _S), ("state_code", _S), ("State", _S), ("gender", _S),
    ("age", _D), ("visa_category", _I), ("visatype", _S), ("travel_mode", _I),
    ("arrival_date", T.DateType()), ("departure_date", T.DateType()),
    ("admitted_until", _S), ("airline", _S), ("admnum", _L),
)

RACE_COLUMNS = ["Afroamerican", "Asian", "Latino", "Native", "White"]

DEMOGRAPHICS = _struct(
    ("State", _S), ("state_code", _S), ("median_age", _D), ("percentage_male", _D),
    ("percentage_female", _D), ("percentage_veterans", _D), ("percentage_foreign_born", _D),
    *[(race, _D) for race in RACE_COLUMNS],
)

AIRPORTS = _struct(
    ("ident", _S), ("type", _S), ("name", _S), ("elevation_ft", _D), ("country", _S),
    ("state_code", _S), ("city_code", _S), ("municipality", _S), ("x_coordinate", _D),
    ("y_coordinate", _D),
)

FACT = _struct(
    ("year", _I), ("month", _I), ("origin_country", _S), ("State", _S), ("state_code", _S),
    ("number_immigrants", _L), ("median_age", _D), ("percentage_male", _D),
    ("percentage_female", _D), ("percentage_veterans", _D), ("percentage_foreign_born", _D),
    ("percentage_afroamerican", _D), ("percentage_asian", _D), ("percentage_latino", _D),
    ("percentage_native", _D), ("percentage_white", _D), ("airport_name", _S),
    ("x_coordinate", _D), ("y_coordinate", _D),
)

# What each monthly update brought.
MONTH_LOG = _struct(
    ("year", _I), ("month", _I), ("records", _L), ("arrivals", _L), ("rejected", _L),
    ("fact_rows", _L), ("failed_checks", _L),
)

# Answers by month, origin and state with all subtotals.
DASHBOARD = _struct(
    ("year", _I), ("month", _I), ("origin_country", _S), ("state_code", _S), ("arrivals", _L),
    ("male", _L), ("female", _L), ("business", _L), ("pleasure", _L), ("student", _L),
    ("average_age", _D), ("top_city_code", _S),
)

NULL_PATTERNS = _struct(
    ("year_is_null", _B), ("month_is_null", _B), ("origin_country_is_null", _B),
    ("state_code_is_null", _B), ("State_is_null", _B),
)

# Rejected admission records with the reason they were set aside.
QUARANTINE = T.StructType(ARRIVAL_RECORDS.fields + [T.StructField("reason", _S, True)])
