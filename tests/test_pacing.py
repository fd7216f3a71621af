"""Request pacing: a pause after every ``pause_every`` requests of a partition."""

import pandas as pd

from picforge.operators.resolve import _paced_calls


def test_pause_after_every_forty_requests():
    pauses = []
    run = _paced_calls(lambda url: "{}", pause_every=40, pause_s=1.0, sleep=pauses.append)
    batches = [pd.DataFrame({"cluster": ["a"] * n, "epid": [1] * n, "fileid": ["f"] * n,
                             "request_url": [f"u{i}" for i in range(n)]}) for n in (30, 30, 25)]
    out = list(run(iter(batches)))
    assert sum(len(b) for b in out) == 85
    assert pauses == [1.0, 1.0]          # after the 40th and the 80th request


def test_null_urls_are_not_requested_or_counted():
    calls, pauses = [], []

    def transport(url):
        calls.append(url)
        raise OSError("down")            # every request fails

    run = _paced_calls(transport, pause_every=2, pause_s=0.5, sleep=pauses.append)
    batch = pd.DataFrame({"cluster": ["a"] * 4, "epid": [1] * 4, "fileid": ["f"] * 4,
                          "request_url": ["u1", None, "u2", "u3"]})
    out = list(run(iter([batch])))[0]
    assert calls == ["u1", "u2", "u3"] and pauses == [0.5]
    assert out["body"].isna().all()
