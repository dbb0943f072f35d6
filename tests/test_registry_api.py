"""Paged requests, against a service made up for the tests."""

from __future__ import annotations

import json
import re

import pandas as pd

from regiflow.sources import registry_api


def fetched(fetch, monkeypatch=None, **options):
    keys = pd.DataFrame({"request_key": ["1", "2"], "api_url": ["u?k=1", "u?k=2"]})
    options = {"top": 2, "retries": 0, "pause": 0, "interval": 0, "until_empty": False} | options
    return list(registry_api._fetch_partition(iter([keys]), fetch, **options))


def five_records(url):
    skip = int(re.search(r"skip=(\d+)", url)[1])
    return 200, json.dumps([url[:5] + str(i) for i in range(skip, min(5, skip + 2))])


def test_pages_leave_the_task_as_they_arrive(monkeypatch):
    monkeypatch.setattr(registry_api, "_HELD_CHARS", 1)
    frames = fetched(five_records)
    assert [len(f) for f in frames] == [1] * 6
    assert pd.concat(frames)["page"].tolist() == [0, 1, 2] * 2


def test_a_service_that_ignores_skip_ends_each_key_with_an_error():
    found = pd.concat(fetched(lambda url: (200, '["a", "b"]'), until_empty=True))
    assert found["http_status"].tolist() == [200, registry_api.REPEATED_PAGE] * 2


def test_failures_are_kept_and_empty_input_gives_nothing():
    def broken(url):
        raise OSError("no route")

    assert pd.concat(fetched(broken))["http_status"].tolist() == [registry_api.NO_ANSWER] * 2
    assert list(registry_api._fetch_partition(iter([]), five_records, 2, 0, 0, 0, False)) == []


class FailsFirst:
    """A made-up service that answers the first ``n`` tries of each URL with ``status``; it notes what it was asked."""

    def __init__(self, status, n=1):
        self.status, self.n, self.asked = status, n, []

    def __call__(self, url):
        self.asked.append(url[:5])
        return (self.status, "busy") if self.asked.count(url[:5]) <= self.n else (200, "[]")


def test_other_keys_go_on_while_a_failed_request_waits():
    service = FailsFirst(503)
    found = pd.concat(fetched(service, retries=1, pause=0.05))
    assert service.asked == ["u?k=1", "u?k=2"] * 2
    assert found[["http_status", "attempts"]].values.tolist() == [[200, 2]] * 2


def test_a_service_that_asks_for_fewer_requests_pauses_the_whole_task(monkeypatch):
    clock = [0.0]
    monkeypatch.setattr(registry_api.time, "monotonic", lambda: clock[0])
    monkeypatch.setattr(registry_api.time, "sleep", lambda s: clock.__setitem__(0, clock[0] + s))
    times = []

    def limited(url):
        times.append(clock[0])
        return (429, "slow down") if len(times) == 1 else (200, "[]")

    assert pd.concat(fetched(limited, retries=1, pause=1))["http_status"].tolist() == [200, 200]
    assert times == [0, 1, 1]
