"""Sources: SAS files, monthly scans, views and previews."""

from __future__ import annotations

import io
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from portolan import schemas
from portolan.operators.ranking import preview
from portolan.sources.raw import monthly_paths, union_months
from portolan.sources.sas import _conform, read_sas_files
from portolan.sources.tables import sql_over_views
from tests import fixtures as fx


def test_sas_files_give_every_record_with_declared_columns(spark, small_dir):
    deliveries = spark.read.parquet(f"{small_dir}/sas_deliveries.parquet")
    records = read_sas_files(deliveries)
    assert records.schema == schemas.ARRIVAL_RECORDS
    expected = []
    for row in deliveries.collect():
        frame = pd.read_sas(io.BytesIO(row.content), format="sas7bdat", encoding="latin-1")
        frame.columns = [name.lower() for name in frame.columns]
        assert frame["i94mon"].nunique() == 1
        for record in frame.reindex(columns=schemas.ARRIVAL_COLUMNS).itertuples(index=False):
            expected.append(tuple(None if pd.isna(x) else x for x in record))
    assert Counter(tuple(r) for r in records.collect()) == Counter(expected)


def test_sas_columns_match_by_name_in_any_case():
    # A made-up chunk: other order and case, padded text, a missing and a further column.
    chunk = pd.DataFrame({"GENDER": ["M  ", "   ", None], "Extra": [1, 2, 3], "CICID": [1.0, None, 3.5], "fltno": ["  7 ", "8", ""]})
    out = _conform(chunk, schemas.ARRIVAL_RECORDS)
    assert list(out.columns) == schemas.ARRIVAL_COLUMNS
    assert out["gender"].tolist() == ["M", None, None]
    assert out["fltno"].tolist() == ["  7", "8", None]
    assert out["cicid"].tolist()[::2] == [1.0, 3.5] and out["cicid"].isna()[1]
    assert out["airline"].isna().all() and out["depdate"].isna().all()


def test_monthly_paths_and_union(spark):
    assert monthly_paths("in/arrivals-{month}.csv", [1, 12]) == [
        "in/arrivals-jan.csv", "in/arrivals-dec.csv"]
    jan = fx.arrival_records(spark).withColumn("extra", F.lit(1))
    feb = fx.arrival_records(spark).drop("gender")
    both = union_months([jan, feb])
    assert both.columns == schemas.ARRIVAL_COLUMNS
    assert both.count() == 2 * len(fx.ARRIVAL_ROWS)


def test_sql_over_views(spark):
    got = sql_over_views(spark, {"records": fx.arrival_records(spark)},
                         "SELECT i94addr, count(*) AS n FROM records GROUP BY i94addr")
    assert {r.i94addr: r.n for r in got.collect()}["AA"] == 5


def test_preview_is_deterministic(spark):
    records = fx.arrival_records(spark)
    shown = [r.cicid for r in preview(records, [F.desc("cicid")], 3).collect()]
    assert shown == [8.0, 7.0, 6.0]
