"""The HTTP client against a made-up connection that drops idle requests."""

import http.client
from types import SimpleNamespace

import pytest

from eventide.operators.enrich import HttpTransport


class Connection:
    opened = 0

    def __init__(self, place, timeout):
        Connection.opened += 1
        self.sent, self.closed, self.fail = [], 0, 0

    def request(self, method, target, body, headers):
        if self.fail:
            self.fail -= 1
            raise http.client.RemoteDisconnected("idle")
        self.sent.append((method, target, body))

    def getresponse(self):
        return SimpleNamespace(status=200, read=lambda: "é".encode())

    def close(self):
        self.closed += 1


def test_one_connection_serves_all_requests_and_reopens_once(monkeypatch):
    monkeypatch.setattr(http.client, "HTTPConnection", Connection)
    client = HttpTransport()
    for _ in range(3):
        assert client.post("http://service.invalid/find?x=1", b"{}", {}, 5.0) == (200, "é")
    assert Connection.opened == 1 and client.connection.sent == [("POST", "/find?x=1", b"{}")] * 3
    client.connection.fail = 1
    assert client.post("http://service.invalid/", b"{}", {}, 5.0)[0] == 200
    client.connection.fail = 2
    with pytest.raises(ConnectionError):
        client.post("http://service.invalid/", b"{}", {}, 5.0)
