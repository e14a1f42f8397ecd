"""Reference SQL (DuckDB dialect) of the jobs, used to cross-check them.

Each text runs over views named like the raw tables (``arrival_records``,
``city_demographics``, ``airport_listing``, ``code_lookup``) and states
what a job returns as plainly as SQL allows, without the plan choices of
the Spark jobs. Jobs whose result is not fixed (samples, streams with a
watermark) or whose ties are open have no entry.
"""

from __future__ import annotations

from portolan.operators import quality as q
from portolan.plans import airports as ap
from portolan.plans import analytics as an
from portolan.plans import arrivals as ar
from portolan.plans import dashboard as db
from portolan.plans import demographics as dm
from portolan.plans import fact as fc
from portolan.plans import journeys as jn
from portolan.plans import landing as ld
from portolan.plans import reports as rp
from portolan.plans import warehouse as wh
from portolan.sources import codebooks as cb

_BOOKS = [cb.STATE_CODES_SQL, cb.PORT_CODES_SQL, cb.COUNTRY_CODES_SQL]


def _with(parts: list[str], body: str) -> str:
    text = body.strip()
    if text[:5].upper() == "WITH ":
        # The body has named subqueries of its own: continue the same list.
        return "WITH " + ",\n".join(parts) + ",\n" + text[5:]
    return "WITH " + ",\n".join(parts) + "\n" + text


def arrivals_sql(body: str) -> str:
    """``body`` over the named subquery ``arrivals`` (valid records, wide layout)."""
    return _with(_BOOKS + [ar.VALID_ARRIVALS_SQL], body)


def fact_sql(body: str, only: str = "") -> str:
    """``body`` over the named subqueries ``arrivals``, ``airports``, ``demographics``, ``fact``."""
    return _with(_BOOKS + [ar.VALID_ARRIVALS_SQL, ap.AIRPORTS_SQL, dm.DEMOGRAPHICS_SQL,
                           fc.MONTHLY_FACT_SQL.format(only=only)], body)


def _arrivals(body: str) -> str:
    return _with(_BOOKS + [ar.VALID_ARRIVALS_SQL], body)


def _fact(body: str, only: str = "") -> str:
    return _with(_BOOKS + [ar.VALID_ARRIVALS_SQL, ap.AIRPORTS_SQL, dm.DEMOGRAPHICS_SQL,
                           fc.MONTHLY_FACT_SQL.format(only=only)], body)


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    arrivals_answers = {
        "monthly_arrivals_by_state": an.MONTHLY_ARRIVALS_BY_STATE_SQL,
        "monthly_arrivals_by_origin": an.MONTHLY_ARRIVALS_BY_ORIGIN_SQL,
        "arrival_flows": an.ARRIVAL_FLOWS_SQL,
        "entry_state_flows": an.ENTRY_STATE_FLOWS_SQL,
        "top_origins_per_month": an.TOP_ORIGINS_PER_MONTH_SQL,
        "top_ports_per_state": an.TOP_PORTS_PER_STATE_SQL,
        "port_share_of_month": an.PORT_SHARE_OF_MONTH_SQL,
        "state_month_over_month": an.STATE_MONTH_OVER_MONTH_SQL,
        "cumulative_arrivals_by_state": an.CUMULATIVE_ARRIVALS_BY_STATE_SQL,
        "state_rank_per_month": an.STATE_RANK_PER_MONTH_SQL,
        "busiest_month_per_state": an.BUSIEST_MONTH_PER_STATE_SQL,
        "top_cities": an.TOP_CITIES_SQL,
        "approx_heavy_ports": an.APPROX_HEAVY_PORTS_SQL,
        "arrivals_per_capita": an.ARRIVALS_PER_CAPITA_SQL,
        "visitors_present_daily": jn.VISITORS_PRESENT_SQL,
        "daily_arrivals": an.DAILY_ARRIVALS_SQL,
        "weekday_profile": an.WEEKDAY_PROFILE_SQL,
        "peak_day_per_port": an.PEAK_DAY_PER_PORT_SQL,
        "stay_length_distribution": an.STAY_LENGTH_DISTRIBUTION_SQL,
        "average_stay_by_visa_category": an.AVERAGE_STAY_BY_VISA_CATEGORY_SQL,
        "overstay_by_origin": an.OVERSTAY_BY_ORIGIN_SQL,
        "age_band_distribution": an.AGE_BAND_DISTRIBUTION_SQL,
        "age_gender_pyramid": an.AGE_GENDER_PYRAMID_SQL,
        "overstay_by_visa_type": an.OVERSTAY_BY_VISA_TYPE_SQL,
        "gender_by_visa_category": an.GENDER_BY_VISA_CATEGORY_SQL,
        "airline_arrivals": an.AIRLINE_ARRIVALS_SQL,
        "origin_gender_mix": an.ORIGIN_GENDER_MIX_SQL,
        "gender_distribution": an.GENDER_DISTRIBUTION_SQL,
        "visa_type_distribution": an.VISA_TYPE_DISTRIBUTION_SQL,
        "visa_category_distribution": an.VISA_CATEGORY_DISTRIBUTION_SQL,
        "travel_mode_decoded": an.TRAVEL_MODE_DECODED_SQL,
        "average_age": an.AVERAGE_AGE_SQL,
        "average_age_by_origin": an.AVERAGE_AGE_BY_ORIGIN_SQL,
        "average_age_by_state": an.AVERAGE_AGE_BY_STATE_SQL,
        "arrivals_table": ar.ARRIVALS_TABLE_SQL,
        "arrivals_wide_cleaned": ar.ARRIVALS_WIDE_SQL,
    }
    out = {name: _arrivals(body) for name, body in arrivals_answers.items()}
    outcomes = _BOOKS + [ar.RECORD_OUTCOMES_SQL]
    out.update({
        "codebook_entries": cb.CODEBOOK_ENTRIES_SQL,
        "airports_table": _with([ap.AIRPORTS_SQL], ap.AIRPORTS_TABLE_SQL),
        "airports_by_type_per_state": _with([ap.AIRPORTS_SQL], ap.AIRPORTS_BY_TYPE_SQL),
        "airport_elevation_by_state": _with([ap.AIRPORTS_SQL], ap.ELEVATION_BY_STATE_SQL),
        "demographics_table": _with(_BOOKS + [dm.DEMOGRAPHICS_SQL], dm.DEMOGRAPHICS_TABLE_SQL),
        "demographics_csv_export": _with(_BOOKS + [dm.DEMOGRAPHICS_SQL],
                                         dm.DEMOGRAPHICS_TABLE_SQL),
        "state_arrival_profile": _with(_BOOKS + [ar.VALID_ARRIVALS_SQL, dm.DEMOGRAPHICS_SQL],
                                       an.STATE_ARRIVAL_PROFILE_SQL),
        "port_airport_match": _with(_BOOKS + [ar.VALID_ARRIVALS_SQL, ap.AIRPORTS_SQL], jn.PORT_AIRPORTS_SQL),
        "origin_destination_profile": _with(_BOOKS + [ar.VALID_ARRIVALS_SQL, dm.DEMOGRAPHICS_SQL],
                                            jn.ORIGIN_PROFILE_SQL),
        "arrivals_fact": _fact(fc.FACT_TABLE_SQL),
        "build_warehouse": _fact(wh.BUILD_REPORT_SQL),
        "arrivals_fact_first_month": _fact(fc.FACT_TABLE_SQL, "WHERE month < 2"),
        "check_null_patterns": _fact(q.NULL_PATTERNS_SQL),
        "check_zero_totals": _fact(q.ZERO_TOTALS_SQL),
        "reconcile_counts": _fact(q.RECONCILE_SQL),
        "arrivals_quarantine": _with(outcomes, ar.QUARANTINE_SQL),
        "stream_arrivals_with_quarantine": _with(outcomes, ar.OUTCOME_TOTALS_SQL),
        "arrivals_landing": ld.LANDED_RECORDS_SQL,
        "stream_arrivals_landing": ld.LANDED_RECORDS_SQL,
        "airport_parse_failures": ap.PARSE_FAILURES_SQL,
        "arrivals_drop_reasons": _with(outcomes, ar.DROP_REASONS_SQL),
        "unknown_country_rows": _with(_BOOKS, ar.UNKNOWN_COUNTRY_ROWS_SQL),
        "arrival_dates": rp.ARRIVAL_DATES_SQL,
        "state_other_bucket": _with(_BOOKS, rp.STATE_OTHER_BUCKET_SQL),
        "arrivals_column_profile": rp.COLUMN_PROFILE_SQL,
        "dashboard_cube": _with(_BOOKS + [ar.VALID_ARRIVALS_SQL, db.BUSY_PORTS_SQL], db.DASHBOARD_CUBE_SQL),
        "late_records_report": rp.LATE_RECORDS_SQL,
        "record_versions": rp.RECORD_VERSIONS_SQL,
        "codebook_coverage": _with(_BOOKS, rp.CODEBOOK_COVERAGE_SQL),
        "arrivals_validation_report": rp.VALIDATION_REPORT_SQL,
        "state_name_mismatch": _with(_BOOKS, rp.STATE_NAME_MISMATCH_SQL),
        "demographics_duplicates_report": rp.DEMOGRAPHICS_DUPLICATES_SQL,
        "stream_monthly_state_counts": _arrivals(an.MONTHLY_ARRIVALS_BY_STATE_SQL),
    })
    return out
