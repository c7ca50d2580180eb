"""Payload files: accepted rows, rejects with reasons, metadata and status."""

import datetime as dt

from pyspark.sql import functions as F
from navlake.operators import payloads as P

# Payloads below are made up for the test, including deliberately broken ones.
GOOD = ('{"meta":{"fund_house":"Alder","scheme_type":"Open Ended","scheme_category":"Equity",'
        '"scheme_code":1,"scheme_name":"Alder Growth"},"data":[{"date":"03-02-2020","nav":"10.50000"},'
        '{"date":"1-2-2020","nav":"10.25"},{"date":"31-02-2020","nav":"11"},{"date":"04-02-2020","nav":"N.A."},'
        '{"date":"05-02-2020","nav":"NaN"}]}')
LIVE = ('{"meta":{"fund_house":"Birch","scheme_type":"Open Ended","scheme_category":"Debt","scheme_code":2,'
        '"scheme_name":"Birch"},"data":[{"date":"07-02-2020","nav":"20.0"}]}')
EMPTY = '{"meta":{"scheme_code":3},"data":[]}'
TRUNCATED = '{"meta":{"scheme_code":4},"data":[{"date":"01-02-2020","nav":"1.0"}'
QUOTED = '{"meta":{"scheme_code":"5","scheme_name":"Elm"},"data":[{"date":"01-02-2020","nav":"5.5"}]}'
BAD_CODE = '{"meta":{"scheme_code":"5a"},"data":[{"date":"01-02-2020","nav":"5.5"}]}'
NO_META = '{"meta":"x","data":[{"date":"01-02-2020","nav":"5.5"}]}'
ARRAY_BODY = '[{"meta":{"scheme_code":6}}]'

FILES = [
    (1, "1.json", dt.datetime(2020, 2, 8, 1, 0), GOOD),
    (2, "2_2020-02-09.live.json", dt.datetime(2020, 2, 9, 1, 0), LIVE),
    (3, "3.json", dt.datetime(2020, 2, 8, 1, 0), EMPTY),
    (4, "4.json", dt.datetime(2020, 2, 8, 1, 0), TRUNCATED),
    (5, "5.json", dt.datetime(2020, 2, 8, 1, 0), QUOTED),
    (6, "notes.txt", dt.datetime(2020, 2, 8, 1, 0), "anything"),
    (7, "7.json", dt.datetime(2020, 2, 8, 1, 0), BAD_CODE),
    (8, "8.json", dt.datetime(2020, 2, 8, 1, 0), NO_META),
    (9, "9.json", dt.datetime(2020, 2, 8, 1, 0), ARRAY_BODY),
    (10, "2_2020-02-30.live.json", dt.datetime(2020, 3, 1, 1, 0), LIVE),
]


def _payloads(spark):
    return spark.createDataFrame(FILES, "payload_id long, file_name string, landed_at timestamp, body string")


def test_file_reasons(spark):
    files = P.parse_files(_payloads(spark))
    got = {r.payload_id: r.file_reason for r in files.collect()}
    assert got == {1: None, 2: None, 3: "no_data", 4: "bad_json", 5: None, 6: "not_payload",
                   7: "bad_code", 8: "no_meta", 9: "bad_json", 10: None}


def test_accepted_plus_rejected_elements_equal_all_elements(spark):
    files = P.parse_files(_payloads(spark))
    total = files.where(F.col("file_reason").isNull()).select(F.sum(F.size("elements"))).first()[0]
    el = P.explode_elements(files)
    assert el.count() == total


def test_metadata_changes_across_landing_days(spark, scratch):
    from navlake.plans.loading import metadata_changes

    def body(name, house="H"):
        # a payload made up for the test
        return (f'{{"meta":{{"fund_house":"{house}","scheme_code":9,"scheme_name":"{name}"}},'
                f'"data":[{{"date":"01-02-2020","nav":"1"}}]}}')
    rows = [
        (1, "9.json", dt.datetime(2020, 2, 1, 9), body("A")),
        (2, "9.json", dt.datetime(2020, 2, 1, 10), body("B")),               # change within a day
        (3, "9.json", dt.datetime(2020, 2, 1, 10), body("B")),               # same time, higher id: no change
        (4, "9_2020-02-03.live.json", dt.datetime(2020, 2, 3, 1), body("A")),  # change across days
        (5, "9.json", dt.datetime(2020, 2, 5, 1), body("A", "H2")),          # house changes
        (6, "9.json", dt.datetime(2020, 2, 4, 1), "{broken"),                # not accepted: skipped
    ]
    spark.createDataFrame(rows, "payload_id long, file_name string, landed_at timestamp, body string") \
        .write.parquet(f"{scratch}/nav_payloads.parquet")
    got = sorted((r.payload_id, list(r.changed_fields)) for r in metadata_changes(spark, scratch).collect())
    assert got == [(2, ["scheme_name"]), (4, ["scheme_name"]), (5, ["fund_house"])]
