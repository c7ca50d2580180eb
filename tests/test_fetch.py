"""Parallel fetch with an in-process transport: failures are recorded, not raised."""

import datetime as dt

from navlake.sources.fetch import Pace, _attempt, fetch_from_archive, fetch_targets, land_fetches, retry_delay


class FakeTransport:
    """Answers from a fixed table; made up for the test. Raises for one path."""

    def get(self, path):
        if path == "/mf/5":
            raise TimeoutError("timed out")
        answers = {"/mf/2": (200, '{"meta":{"scheme_code":2},"data":[]}', None),
                   "/mf/1/latest": (200, '{"meta":{"scheme_code":1},"data":[]}', None)}
        return answers.get(path, (404, None, "HTTP 404 Not Found"))


def test_fetch_records_every_outcome(spark, scratch):
    targets = spark.createDataFrame([
        (1, 2, "history", "/mf/2", "2.json"),
        (2, 1, "live", "/mf/1/latest", "1_2024-01-02.live.json"),
        (3, 3, "history", "/mf/3", "3.json"),
        (4, 5, "history", "/mf/5", "5.json"),
    ], "task_id long, scheme_code long, kind string, request_path string, file_name string")
    results = fetch_targets(targets, FakeTransport(), concurrency=2, threads=2, fetched_on="2024-01-02", backoff=0.01)
    attempts, landed = land_fetches(results, scratch)
    got = {r.task_id: (r.http_status, r.error is None, r.fetched_on) for r in attempts.collect()}
    day = dt.date(2024, 1, 2)
    assert got == {1: (200, True, day), 2: (200, True, day), 3: (404, False, day), 4: (None, False, day)}
    assert sorted(r.file_name for r in landed.collect()) == ["1_2024-01-02.live.json", "2.json"]


class BusyService:
    """A service made up for the test: it allows a number of requests a second and refuses the others for a while."""

    def __init__(self, clock, allowed):
        self.clock, self.allowed, self.sent = clock, allowed, []

    def get(self, path):
        now = self.clock.now
        self.sent.append(now)
        busy = sum(now - 1 < t <= now for t in self.sent) > self.allowed
        return (429, None, "HTTP 429", 2.0) if busy else (200, path, None, None)


class Clock:
    now = 0.0

    def sleep(self, seconds):
        self.now += seconds


def test_refused_requests_wait_as_asked_and_slow_down():
    clock = Clock()
    service, pace = BusyService(clock, allowed=5), Pace(20, lambda: clock.now, clock.sleep)
    answers = [_attempt(service, f"/{k}", pace, retries=3, backoff=1.0)[0] for k in range(200)]
    assert set(answers) == {200}
    refused = len(service.sent) - 200
    assert refused < 20  # at an unchanged rate three of four would be
    first = next(k for k in range(1, len(service.sent)) if service.sent[k] - service.sent[k - 1] >= 2)
    assert first == 6  # nothing is sent for the two seconds after the first refusal


def test_the_request_budget_spaces_requests():
    clock = Clock()
    service, pace = BusyService(clock, allowed=100), Pace(4, lambda: clock.now, clock.sleep)
    for k in range(9):
        _attempt(service, "/", pace, 0, 1.0)
    assert clock.now == 2.0


def test_a_service_that_asks_for_too_long_a_wait_fails_the_request():
    class Closed:
        def get(self, path):
            return 503, None, "HTTP 503", 7200.0

    clock = Clock()
    assert _attempt(Closed(), "/", Pace(None, lambda: clock.now, clock.sleep), 5, 1.0) == (503, None, "HTTP 503") and clock.now == 0
    assert retry_delay("7") == 7.0 and retry_delay(None) is None and retry_delay("soon") is None
    assert retry_delay("Wed, 21 Oct 2015 07:28:00 GMT") == 0.0


def test_archived_payloads_answer_requests(spark):
    payloads = [(1, "2.json", dt.datetime(2024, 1, 1), "old"), (2, "2.json", dt.datetime(2024, 1, 2), "new"), (3, "2_2024-01-01.live.json", dt.datetime(2024, 1, 3), "live")]
    targets = spark.createDataFrame([(1, 2, "history", "/mf/2", "2.json"), (2, 3, "history", "/mf/3", "3.json")],
                                    "task_id long, scheme_code long, kind string, request_path string, file_name string")
    found = fetch_from_archive(targets, spark.createDataFrame(payloads, "payload_id long, file_name string, landed_at timestamp, body string"))
    assert sorted((r.task_id, r.http_status, r.body, r.error is None) for r in found.collect()) == [(1, 200, "new", True), (2, 404, None, False)]
