"""One task's requests to a portal over HTTP.

A portal may be busy, limit how often it is asked, or break transfers off.
A request is repeated where that can help, never before the time that
``Retry-After`` names, and a broken transfer goes on at the byte where it
stopped, as long as the portal still serves the same version of the file.
All tasks together keep within one request limit without talking to each
other: time is cut into turns, and each turn belongs to one task.

The access key is added here, inside the task. Error texts name only the
kind of an exception, since its message may hold the URL with the key.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Container, Iterator
from dataclasses import dataclass, field
from email.utils import parsedate_to_datetime

# What a transfer passes on at a time; what a break loses at most.
CHUNK = 64 * 1024


@dataclass(frozen=True)
class HttpSettings:
    """How a portal is asked; see :class:`feedlake.sources.portal.HttpPortal`."""

    key_param: str = "key"
    key_provider: Callable[[], str] | None = None
    timeout: float = 60.0
    retries: int = 3
    parallelism: int = 8
    extra_params: dict = field(default_factory=dict)
    adapter_factory: Callable | None = None
    backoff: float = 1.0
    requests_per_second: float | None = None
    longest_wait: float = 600.0


class _StartAgain(Exception):
    """The bytes received so far are no part of the file that is served now."""


class _GivenUp(Exception):
    """The transfer kept breaking off."""


def worth_asking_again(status: int) -> bool:
    """Whether an answer says that the portal is busy or broken, not that the request is wrong."""
    return status == 429 or status >= 500


def seconds_to_wait(retry_after: str | None, now: float) -> float:
    """What a ``Retry-After`` header, a number of seconds or a date, asks for; 0 without a readable one."""
    text = (retry_after or "").strip()
    if text.isascii() and text.isdigit():
        return float(text)
    try:
        return max(0.0, parsedate_to_datetime(text).timestamp() - now)
    except (TypeError, ValueError):
        return 0.0


def next_turn(now: float, per_second: float, tasks: int, task: int, last: int) -> int:
    """The first turn after ``last`` that has not begun and belongs to ``task``; turn n begins at ``n / per_second``."""
    turn = max(math.ceil(now * per_second), last + 1)
    return turn + (task - turn) % tasks


class PortalClient:
    """One task's session with a portal."""

    def __init__(self, settings: HttpSettings, url: str):
        import requests
        from pyspark import TaskContext

        self.settings, self.url = settings, url
        self.session = requests.Session()
        # Compressed transfers could not go on at a byte of the file.
        self.session.headers.update({"User-Agent": "feedlake", "Accept-Encoding": "identity"})
        if settings.adapter_factory is not None:
            adapter = settings.adapter_factory()
            self.session.mount("https://", adapter)
            self.session.mount("http://", adapter)
        context = TaskContext.get()
        self.task, self.turn = context.partitionId() if context else 0, -1

    def get(self, params: dict, headers: dict):
        """The answer to one request, its body unread."""
        s = self.settings
        if s.requests_per_second:
            self.turn = next_turn(time.time(), s.requests_per_second, s.parallelism, self.task, self.turn)
            time.sleep(max(0.0, self.turn / s.requests_per_second - time.time()))
        query = {**s.extra_params, **params}
        key = s.key_provider() if s.key_provider else None
        if key:
            query[s.key_param] = key
        return self.session.get(self.url, params=query, headers=headers, timeout=s.timeout, stream=True)

    def ask(self, params: dict) -> Answer:
        """The portal's answer to ``params``, asked again where that can help."""
        return Answer(self, params)


class Answer:
    """A portal's last answer to a question.

    ``status`` is null if the connection broke, ``error`` null for a complete
    answer below 400, and ``n_requests`` the number of requests made. At most
    ``retries`` requests in a row bring nothing new; then it is given up.
    """

    def __init__(self, client: PortalClient, params: dict):
        self.client, self.params = client, params
        self.status: int | None = None
        self.error: str | None = None
        self.n_requests = self.failures = self.restarts = 0
        self.response = None
        self._request({})

    def _request(self, headers: dict) -> None:
        settings = self.client.settings
        while True:
            self.n_requests += 1
            wait = min(settings.backoff * 2**self.failures, 10.0)
            try:
                self.response = self.client.get(self.params, headers)
            except Exception as exc:  # a transport error becomes a row
                self.response = self.status = None
                self.error = f"no response after {self.n_requests} requests ({type(exc).__name__})"
            else:
                self.status = self.response.status_code
                self.error = None if self.response.ok else f"HTTP {self.status}"
                if not worth_asking_again(self.status):
                    return
                wait = max(wait, seconds_to_wait(self.response.headers.get("Retry-After"), time.time()))
            self.failures += 1
            # Asking before the time that the portal named would be worse than giving up.
            if self.failures >= settings.retries or wait > settings.longest_wait:
                return
            self.close()
            time.sleep(wait)

    def close(self) -> None:
        if self.response is not None:
            self.response.close()

    def reason(self) -> str:
        """Why this answer is not taken."""
        return self.error or f"HTTP {self.status}"

    def read(self) -> bytes | None:
        """The whole body in memory, whatever the status; null if it could not be had."""
        return self.save(b"".join)

    def save(self, write: Callable, statuses: Container[int] | None = None):
        """What ``write`` returns for the body's chunks; null if there is none to be had.

        Only answers with one of ``statuses`` are written, if given. ``write``
        is called again, from the first byte on, after it raised an
        ``OSError`` and if the file has changed during the transfer.
        """
        try:
            while self.response is not None and (statuses is None or self.status in statuses):
                try:
                    return write(self._body())
                except _StartAgain:
                    self._count_restart("file keeps changing")
                except OSError as exc:
                    self._count_restart(f"write failed with {type(exc).__name__}")
                    self.close()
                    self._request({})
        except _GivenUp as reason:
            self.status, self.error = None, f"transfer failed: {reason}"
        finally:
            self.close()
        return None

    def _count_restart(self, reason: str) -> None:
        self.restarts += 1
        if self.restarts >= self.client.settings.retries:
            raise _GivenUp(reason)

    def _count_break(self, reason: str, gained: bool) -> None:
        """Only breaks in a row that bring nothing new count."""
        settings = self.client.settings
        self.failures = 0 if gained else self.failures + 1
        if self.failures >= settings.retries:
            raise _GivenUp(reason)
        if not gained:
            time.sleep(min(settings.backoff * 2**self.failures, 10.0))

    def _body(self) -> Iterator[bytes]:
        """The body's chunks, over as many requests as it takes."""
        version, received = _version(self.response), 0
        while True:
            before, broken = received, "incomplete body"
            try:
                for chunk in self.response.iter_content(CHUNK):
                    received += len(chunk)
                    yield chunk
                if received - before >= _length(self.response):
                    return
            except OSError as exc:  # the connection broke
                broken = type(exc).__name__
            self.close()
            self._count_break(broken, gained=version is not None and received > before)
            if version is None or received == 0:
                self._request({})
                raise _StartAgain
            self._request({"Range": f"bytes={received}-", "If-Range": version})
            if not _continues(self.response, version, received):
                if self.status in (206, 416):  # another part than asked for, or none
                    self.close()
                    self._request({})
                raise _StartAgain
            self.status = 200


def _version(response) -> str | None:
    """What tells this version of a file from others; null if a transfer of it can't go on after a break."""
    if response.status_code not in (200, 206) or response.headers.get("Content-Encoding"):
        return None
    tag = response.headers.get("ETag", "")
    return tag if tag and not tag.startswith("W/") else response.headers.get("Last-Modified")


def _length(response) -> int:
    """The bytes that this answer announced; 0 if it did not."""
    return 0 if response.headers.get("Content-Encoding") else int(response.headers.get("Content-Length", 0))


def _continues(response, version: str, start: int) -> bool:
    """Whether an answer is the rest, from ``start`` on, of the same version."""
    return (response is not None and response.status_code == 206 and _version(response) in (None, version)
            and response.headers.get("Content-Range", "").startswith(f"bytes {start}-"))
