"""Ready-to-run jobs: each reads the raw tables from a folder and returns a result.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds
``arrival_records.parquet``, ``city_demographics.parquet``,
``airport_listing.parquet`` and ``code_lookup.parquet``. Jobs that store
tables write them under a fresh folder inside the session's shared folder
(``spark.checkpoint.dir``) and return the table as read back, so the
result is what a later job would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan import schemas
from portolan.operators import quality
from portolan.plans import airports as airport_plans
from portolan.plans import analytics, arrivals, journeys, landing, reports
from portolan.plans.airports import airports_table as build_airports
from portolan.plans.airports import parse_failures
from portolan.plans.demographics import demographics_table as build_demographics
from portolan.plans.demographics import state_population
from portolan.plans.dashboard import dashboard_cube as build_dashboard
from portolan.plans.fact import ARRIVAL_KEYS
from portolan.plans.fact import arrivals_fact as build_fact
from portolan.plans import history as histories
from portolan.plans import estimates, near_airports, summaries
from portolan.operators.similar import similar_names_of_sources
from portolan.plans.monthly import update_by_month
from portolan.plans.warehouse import (
    RawInputs,
    Warehouse,
    build_warehouse as build_all,
    store_arrivals,
    store_arrivals_and_quarantine,
    store_fact,
)
from portolan.session import new_run_folder
from portolan.sources.codebooks import PORTS, Codebooks, codebook_entries
from portolan.sources.raw import raw_table_path, read_raw
from portolan.sources.sas import read_sas_files
from portolan.sources.tables import computed, read_csv, read_parquet, write_csv, write_parquet


def _inputs(spark: SparkSession, source_dir: str) -> tuple[RawInputs, Codebooks]:
    raw = RawInputs.from_folder(spark, source_dir)
    return raw, raw.codebooks()


def _arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, books = _inputs(spark, source_dir)
    return arrivals.arrivals_table(raw.arrival_records, books)


def _wide(spark: SparkSession, source_dir: str) -> tuple[DataFrame, Codebooks]:
    raw, books = _inputs(spark, source_dir)
    return arrivals.arrivals_wide(raw.arrival_records, books), books


def _stored_fact(spark: SparkSession, source_dir: str, label: str,
                 first_month_only: bool = False, checked: bool = True) -> tuple[DataFrame, DataFrame]:
    """Build and store the fact; return the counted arrivals and the fact as read back.

    If the fact is to be ``checked``, the counts are stored for the checks to read again.
    """
    raw, books = _inputs(spark, source_dir)
    records = raw.arrival_records
    if first_month_only:
        # On the raw column, so that the scan skips the other months.
        records = records.filter(F.col("i94mon") < F.lit(2.0))
    # The raw records are read once; the fact and its checks start from their counts.
    counted = quality.source_counts(arrivals.arrivals_table(records, books), ARRIVAL_KEYS)
    if checked:
        counted = computed(counted)
    demo = build_demographics(raw.city_demographics, books)
    ports = build_airports(raw.airport_listing)
    wh = Warehouse(new_run_folder(spark, label))
    store_fact(build_fact(counted, demo, ports), wh.fact)
    return counted, wh.read_fact(spark)


# --- tables ------------------------------------------------------------------------

def codebook_entries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All codebook sections as code-to-label rows; fails on a repeated code."""
    return codebook_entries(read_raw(spark, source_dir, "code_lookup"))


def arrivals_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid arrivals with origin, port and state labels, stored by year and month."""
    folder = new_run_folder(spark, "arrivals")
    store_arrivals(_arrivals(spark, source_dir), folder)
    return read_parquet(spark, folder, schemas.ARRIVALS)


def arrivals_wide_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid arrivals widened with traveller fields, stored by year and month."""
    wide, _ = _wide(spark, source_dir)
    folder = new_run_folder(spark, "arrivals-wide")
    write_parquet(wide, folder, ("year", "month"), replace="partitions")
    return read_parquet(spark, folder, schemas.ARRIVALS_WIDE)


def demographics_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """State demographic profiles, stored as text with a header and read back."""
    raw, books = _inputs(spark, source_dir)
    folder = new_run_folder(spark, "demographics")
    write_csv(build_demographics(raw.city_demographics, books), folder)
    return read_csv(spark, folder, schemas.DEMOGRAPHICS)


def airports_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """US airports with parsed region, elevation and position, stored as text."""
    folder = new_run_folder(spark, "airports")
    write_csv(build_airports(read_raw(spark, source_dir, "airport_listing")), folder)
    return read_csv(spark, folder, schemas.AIRPORTS)


def arrivals_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly fact over all months, stored as Parquet and read back."""
    return _stored_fact(spark, source_dir, "fact", checked=False)[1]


def arrivals_fact_first_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly fact over arrivals of month 1 only, stored and read back."""
    return _stored_fact(spark, source_dir, "fact-first-month", first_month_only=True, checked=False)[1]


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store all four tables; row count of each as read back."""
    raw = RawInputs.from_folder(spark, source_dir)
    return build_all(spark, raw, new_run_folder(spark, "warehouse"))


def arrivals_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records landed with blank text and NaN as NULL, by file year and month."""
    folder = new_run_folder(spark, "landing")
    landing.land_arrivals(read_raw(spark, source_dir, "arrival_records"), folder)
    return landing.read_landed(spark, folder)


def sas_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of all delivered SAS files, landed by file year and month."""
    folder = new_run_folder(spark, "sas-landing")
    landing.land_arrivals(read_sas_files(spark.read.parquet(raw_table_path(source_dir, "sas_deliveries"))), folder)
    return landing.read_landed(spark, folder)


def monthly_warehouse_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the delivered SAS files, update a new warehouse month by month and return its log."""
    raw = RawInputs(sas_landing(spark, source_dir), *(
        read_raw(spark, source_dir, name) for name in ("city_demographics", "airport_listing", "code_lookup")))
    return update_by_month(spark, raw, new_run_folder(spark, "monthly-updates"))


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals by month, origin and state with all subtotals, stored as one table."""
    folder = new_run_folder(spark, "dashboard")
    write_parquet(build_dashboard(_wide(spark, source_dir)[0]), folder)
    return read_parquet(spark, folder, schemas.DASHBOARD)


def arrivals_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How complete and how varied each column of the raw arrivals is."""
    return reports.column_profile(read_raw(spark, source_dir, "arrival_records"))


def arrivals_upsert_restated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest filed version of every record id, merged into a keyed table."""
    folder = new_run_folder(spark, "latest-records")
    landing.merge_latest(read_raw(spark, source_dir, "arrival_records"), folder)
    return landing.read_latest(spark, folder)


def arrivals_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rejected raw record with its reason, stored beside the arrivals table."""
    raw, books = _inputs(spark, source_dir)
    wh = Warehouse(new_run_folder(spark, "arrivals-quarantine"))
    store_arrivals_and_quarantine(raw.arrival_records, books, wh)
    return wh.read_quarantine(spark)


# --- fact checks -------------------------------------------------------------------

def check_null_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct missing-value patterns over five key columns of the stored fact."""
    return quality.check_null_patterns(_stored_fact(spark, source_dir, "fact-nulls")[1])


def check_undercount(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-months with more arrivals than the stored fact's summed count."""
    stored, fact = _stored_fact(spark, source_dir, "fact-undercount")
    return quality.check_undercount(stored, fact)


def check_zero_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """States whose summed count in the stored fact is zero."""
    return quality.check_zero_totals(_stored_fact(spark, source_dir, "fact-zero")[1])


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offending rows and pass or fail per fact check, on the stored fact."""
    stored, fact = _stored_fact(spark, source_dir, "fact-quality")
    return quality.quality_report(stored, fact)


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals against fact sums per state-month, with a status per group."""
    stored, fact = _stored_fact(spark, source_dir, "fact-reconcile")
    return quality.reconcile_counts(stored, fact)


# --- answers from the arrivals table ----------------------------------------------------

def monthly_arrivals_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid arrivals per month and destination state."""
    return analytics.monthly_arrivals_by_state(_arrivals(spark, source_dir))


def monthly_arrivals_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid arrivals per month and country of residence label."""
    return analytics.monthly_arrivals_by_origin(_arrivals(spark, source_dir))


def top_origins_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five countries of residence with the most arrivals each month."""
    return analytics.top_origins_per_month(_arrivals(spark, source_dir))


def top_ports_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three busiest ports of entry for each destination state."""
    return analytics.top_ports_per_state(_arrivals(spark, source_dir))


def port_share_of_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each port's arrivals in a month and its share of the month's total."""
    return analytics.port_share_of_month(_arrivals(spark, source_dir))


def state_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in each state's arrivals against the previous month."""
    return analytics.state_month_over_month(_arrivals(spark, source_dir))


def cumulative_arrivals_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date running total of arrivals per state."""
    return analytics.cumulative_arrivals_by_state(_arrivals(spark, source_dir))


def state_rank_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of states by arrivals within each month."""
    return analytics.state_rank_per_month(_arrivals(spark, source_dir))


def busiest_month_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month with the most arrivals per state (earliest among ties)."""
    return analytics.busiest_month_per_state(_arrivals(spark, source_dir))


def top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest ports of entry, by port code."""
    return analytics.top_cities(_arrivals(spark, source_dir))


def arrival_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Additive arrivals by month, origin, port and destination state."""
    return analytics.arrival_flows(_arrivals(spark, source_dir))


def entry_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals by the state of the port of entry and the destination state."""
    return analytics.entry_state_flows(_arrivals(spark, source_dir))


def approx_heavy_ports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ports carrying at least one percent of all arrivals, with counts."""
    return analytics.approx_heavy_ports(_arrivals(spark, source_dir))


def arrivals_sample_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of valid arrivals."""
    raw, books = _inputs(spark, source_dir)
    return arrivals.arrivals_table(analytics.sample_records(raw.arrival_records), books)


def arrivals_per_capita(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals over the year per thousand residents of each state."""
    raw, books = _inputs(spark, source_dir)
    return analytics.arrivals_per_capita(arrivals.arrivals_table(raw.arrival_records, books),
                                         state_population(raw.city_demographics))


def state_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's arrivals beside its demographic profile rows."""
    raw, books = _inputs(spark, source_dir)
    return analytics.state_arrival_profile(arrivals.arrivals_table(raw.arrival_records, books),
                                           build_demographics(raw.city_demographics, books))


def port_airport_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each port of entry with its arrivals and the airports of its own town."""
    raw, books = _inputs(spark, source_dir)
    return journeys.port_airport_match(books.section(PORTS), build_airports(raw.airport_listing),
                                       arrivals.arrivals_table(raw.arrival_records, books))


def origin_destination_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average demographic profile of the states that travellers of each origin go to."""
    return journeys.origin_destination_profile(arrivals_table(spark, source_dir),
                                               demographics_table(spark, source_dir))


def airport_arrivals_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per month, origin and state by the large airport near their port, each counted once."""
    raw, books = _inputs(spark, source_dir)
    return near_airports.airport_arrivals_fact(arrivals.arrivals_table(raw.arrival_records, books), books.section(PORTS), raw.airport_listing)


def flow_hubs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ports and states on which the travel of all countries converges."""
    flows = _arrivals(spark, source_dir).groupBy("origin_country", "city_code", "state_code").agg(F.count(F.lit(1)).alias("arrivals"))
    return estimates.flow_hubs(computed(flows))


def missing_state_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """A likely destination state for every record with a listed port and a country."""
    raw, books = _inputs(spark, source_dir)
    return estimates.missing_state_estimate(raw.arrival_records, books)


def similar_town_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Towns that ports, airports and city statistics may spell differently."""
    raw, books = _inputs(spark, source_dir)
    town = F.regexp_extract("label", journeys.TOWN_AND_STATE, 1).alias("town")
    return similar_names_of_sources({"port": books.section(PORTS).select(town), "airport": raw.airport_listing.select("municipality"), "city": raw.city_demographics.select("city")})


def arrivals_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's monthly arrivals as known at the end of every filing month, from a stored history."""
    raw, books = _inputs(spark, source_dir)
    return histories.arrivals_as_known(computed(histories.record_history(raw.arrival_records)), books)


# --- answers from the wide arrivals table --------------------------------------------

def visitors_present_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travellers present in each destination state on each day."""
    return journeys.visitors_present_daily(_wide(spark, source_dir)[0])


def daily_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid arrivals per calendar day of arrival."""
    return analytics.daily_arrivals(_wide(spark, source_dir)[0])


def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average arrivals per day for each weekday, Monday 1 to Sunday 7."""
    return analytics.weekday_profile(_wide(spark, source_dir)[0])


def peak_day_per_port(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day with the most arrivals per port (earliest among ties)."""
    return analytics.peak_day_per_port(_wide(spark, source_dir)[0])


def stay_length_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per whole number of days stayed."""
    return analytics.stay_length_distribution(_wide(spark, source_dir)[0])


def average_stay_by_visa_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travellers and mean stay in days per visa category label."""
    return analytics.average_stay_by_visa_category(*_wide(spark, source_dir))


def overstay_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departed travellers per origin and how many left after their admitted date."""
    return analytics.overstay_by_origin(_wide(spark, source_dir)[0])


def age_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per ten-year age band."""
    return analytics.age_band_distribution(_wide(spark, source_dir)[0])


def age_gender_pyramid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Male, female and other arrivals per ten-year age band."""
    return analytics.age_gender_pyramid(_wide(spark, source_dir)[0])


def overstay_by_visa_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departed travellers per admission class and how many overstayed."""
    return analytics.overstay_by_visa_type(_wide(spark, source_dir)[0])


def gender_by_visa_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Male, female and other arrivals per visa category label."""
    return analytics.gender_by_visa_category(*_wide(spark, source_dir))


def airline_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty carriers with the most air arrivals."""
    return analytics.airline_arrivals(_wide(spark, source_dir)[0])


def origin_gender_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Male and female arrivals per origin with the female share."""
    return analytics.origin_gender_mix(_wide(spark, source_dir)[0])


def gender_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals and share per recorded gender, missing gender as a group."""
    return analytics.gender_distribution(_wide(spark, source_dir)[0])


def visa_type_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals and share per admission class."""
    return analytics.visa_type_distribution(_wide(spark, source_dir)[0])


def visa_category_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals and share per visa category label."""
    return analytics.visa_category_distribution(*_wide(spark, source_dir))


def travel_mode_decoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per travel mode label, unknown modes as Other."""
    return analytics.travel_mode_decoded(*_wide(spark, source_dir))


def average_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean recorded age of valid arrivals over the whole input."""
    return analytics.average_age(_wide(spark, source_dir)[0])


def average_age_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean recorded age per country of residence label."""
    return analytics.average_age_by_origin(_wide(spark, source_dir)[0])


def average_age_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean recorded age per destination state."""
    return analytics.average_age_by_state(_wide(spark, source_dir)[0])


def approx_distinct_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals and estimated distinct admission numbers per month."""
    return analytics.approx_distinct_admissions(_wide(spark, source_dir)[0])


def stay_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of travellers per visa category still in the country after each length of stay."""
    return estimates.stay_survival(*_wide(spark, source_dir))


def gender_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travellers per gender, visa category and age band, incomplete records shared out."""
    return estimates.gender_estimate(_wide(spark, source_dir)[0])


def origin_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average age and shares of women and business travellers per country, with margins of error."""
    return estimates.origin_margins(_wide(spark, source_dir)[0])


def travellers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct admissions and typical ages for every span of months, from stored monthly summaries."""
    folder = new_run_folder(spark, "month-summaries")
    summaries.store_summaries(_wide(spark, source_dir)[0], folder)
    return summaries.travellers_any_period(read_parquet(spark, folder))


def approx_age_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile age per origin."""
    return analytics.approx_age_quantiles(_wide(spark, source_dir)[0])


# --- airports ----------------------------------------------------------------------------

def airports_by_type_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Small, medium and large US airports per state."""
    return airport_plans.airports_by_type_per_state(build_airports(read_raw(spark, source_dir, "airport_listing")))


def airport_elevation_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest, highest and mean airport elevation per state."""
    return airport_plans.elevation_by_state(build_airports(read_raw(spark, source_dir, "airport_listing")))


def airport_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept US airports whose text fields do not parse cleanly."""
    return parse_failures(read_raw(spark, source_dir, "airport_listing"))


# --- raw-record reports --------------------------------------------------------------

def arrival_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar arrival and departure dates and stay length of every raw record."""
    return reports.arrival_dates(read_raw(spark, source_dir, "arrival_records"))


def state_other_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw record counted by state, unknown states as Other."""
    raw, books = _inputs(spark, source_dir)
    return reports.state_other_bucket(raw.arrival_records, books)


def arrivals_drop_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records kept and dropped per reason, per file month."""
    raw, books = _inputs(spark, source_dir)
    return arrivals.drop_reasons(raw.arrival_records, books)


def unknown_country_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records the arrivals job would fail on: valid but with an unlisted country."""
    raw, books = _inputs(spark, source_dir)
    return arrivals.unknown_country_rows(raw.arrival_records, books)


def late_records_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records delivered in a later monthly file, and how late they were filed."""
    return reports.late_records_report(read_raw(spark, source_dir, "arrival_records"))


def record_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record ids on several raw rows: rows, distinct rows, latest filing day."""
    return reports.record_versions(read_raw(spark, source_dir, "arrival_records"))


def codebook_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes seen in the raw records that their codebook lacks."""
    raw, books = _inputs(spark, source_dir)
    return reports.codebook_coverage(raw.arrival_records, books)


def arrivals_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records breaking each of six plausibility rules."""
    return reports.arrivals_validation_report(read_raw(spark, source_dir, "arrival_records"))


def state_name_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed state codes whose demographics name differs from the codebook's."""
    raw, books = _inputs(spark, source_dir)
    return reports.state_name_mismatch(raw.city_demographics, books)


def demographics_duplicates_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """City and race combinations on several demographics rows."""
    return reports.demographics_duplicates_report(read_raw(spark, source_dir, "city_demographics"))


def demographics_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographics written as text with a header and read back with types."""
    return demographics_table(spark, source_dir)
