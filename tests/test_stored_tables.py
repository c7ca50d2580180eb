"""Stored tables: bucket counts, registration, and payloads with damaged parts."""

import datetime as dt
from pathlib import Path

import numpy as np
import pytest

from navlake import schemas
from navlake.operators.cashflows import _xirr
from navlake.operators.payloads import element_rejects, explode_elements, file_rejects, parse_files, with_fetch_day
from navlake.plans.catalog import register_tables


META = '"meta":{"scheme_code":"7","fund_house":"A"}'
GOOD = '{"date":"02-01-2024","nav":"10.5"}'


# The damaged bodies are made up for this test.
def test_a_bad_element_costs_only_itself(spark):
    bodies = {1: f'{{{META},"data":["x",{GOOD}]}}', 2: f'{{{META},"data":[5,null,{GOOD}]}}', 3: f'{{{META},"data":[{GOOD}]}} trailing',
              4: f'{{"meta":"{{\\"scheme_code\\":7}}","data":[{GOOD}]}}', 5: f'{{{META},"data":"[1]"}}', 6: f'{{{META},"data":[{GOOD}]',
              7: f'{{{META},"data":[]}}', 8: f'{{{META},"data":[{GOOD},{GOOD}]}}'}
    names = {8: "7_2024-02-30.live.json"}
    rows = [(k, names.get(k, "7.json"), dt.datetime(2024, 1, 5), b) for k, b in bodies.items()]
    files = parse_files(spark.createDataFrame(rows, schemas.NAV_PAYLOADS))
    assert {r.payload_id: r.file_reason for r in files.collect()} == {
        1: None, 2: None, 3: "bad_json", 4: "no_meta", 5: "no_data", 6: "bad_json", 7: "no_data", 8: None}
    elements = with_fetch_day(explode_elements(files))
    good = elements.where("element_reason IS NULL AND fetched_on IS NOT NULL").collect()
    assert sorted((r.payload_id, r.pos, r.nav) for r in good) == [(1, 1, 10.5), (2, 2, 10.5)]
    assert sorted((r.payload_id, str(r.raw), r.reason) for r in element_rejects(elements).collect()) == [
        (1, "x", "bad_date"), (2, "5", "bad_date"), (2, "null", "bad_date")]
    assert [(r.payload_id, r.raw) for r in file_rejects(files).where("reason = 'bad_name_date'").collect()] == [(8, bodies[8])]


def test_registration_follows_the_folder(spark, data_dir):
    for scale in ("sf0.001", "sf0.01"):
        got = {r.table_name: r["rows"] for r in register_tables(spark, f"{data_dir}/{scale}", "follows").collect()}
        assert got["nav_history"] == spark.read.parquet(f"{data_dir}/{scale}/nav_history.parquet").count()


@pytest.mark.parametrize("last", [90.0, 110.0])
def test_rates_of_very_short_plans(last):
    days, amounts = [0.0, 1.0], [-1000.0, -1000.0]
    rate = _xirr(np.array(days), np.array(amounts), 1.0, 10 * last + 1000)
    assert rate == pytest.approx((last / 100) ** 365 - 1, rel=1e-6)


def test_no_rate_where_nothing_was_invested_before_the_end():
    assert _xirr(np.array([3.0]), np.array([-1000.0]), 3.0, 900.0) is None
