"""Tests for the HTTP transport, with the network call mocked."""

from io import BytesIO
from urllib.error import HTTPError
from urllib.response import addinfourl

from hourvane.sources import transport

URL = "https://weather.invalid/history"


def test_http_get_replaces_invalid_utf8_bytes(monkeypatch):
    response = addinfourl(BytesIO(b"caf\xe9"), {}, URL, 200)
    monkeypatch.setattr(transport, "urlopen", lambda url, timeout: response)
    assert transport.http_get(URL, 1) == (200, "caf\N{REPLACEMENT CHARACTER}")


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", {}, BytesIO(b"slow down"))

    monkeypatch.setattr(transport, "urlopen", raise_http_error)
    assert transport.http_get(URL, 1) == (429, "slow down")
