"""Page fetching records a result or an error per URL without failing the batch."""


def test_csv_fields_may_be_longer_than_the_parsers_default():
    from quarry.functions.pyhelpers import csv_records

    assert csv_records('a,"' + "x" * 140_000 + '"\n') == [["a", "x" * 140_000]]


def test_http_fetcher_reads_whole_pages(monkeypatch):
    import io
    import urllib.request
    from email.message import Message

    from quarry.operators.fetching import http_fetcher

    class Reply(io.BytesIO):
        status, headers = 200, Message()

    monkeypatch.setattr(urllib.request, "urlopen", lambda *a, **k: Reply(b"x" * (6 << 20)))
    assert len(http_fetcher()("http://made.up.test/")[1]) == 6 << 20
