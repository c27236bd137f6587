"""HTTP client for the series service, with a timeout and retries."""

from collections.abc import Callable
from dataclasses import dataclass
from http.client import HTTPException
from time import sleep
from urllib import request
from urllib.error import HTTPError

Response = tuple[int | None, str | None]
Client = Callable[[str], Response]

OK = 200
TOO_MANY_REQUESTS = 429
MIN_SERVER_ERROR_STATUS = 500


@dataclass(frozen=True)
class HttpClient:
    """Fetch a URL and return its status and body, both None if there was no response. Failed requests never raise."""

    timeout_seconds: float = 30
    attempts: int = 3
    first_pause_seconds: float = 1

    def __call__(self, url: str) -> Response:
        status, body = self._get(url)
        for retry in range(self.attempts - 1):
            if (
                status is not None
                and status != TOO_MANY_REQUESTS
                and status < MIN_SERVER_ERROR_STATUS
            ):
                break
            sleep(self.first_pause_seconds * 2**retry)
            status, body = self._get(url)
        return status, body

    def _get(self, url: str) -> Response:
        try:
            with request.urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status, _decode(
                    response.read(), response.headers.get_content_charset("utf-8")
                )
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException, UnicodeError):
            return None, None


def _decode(body: bytes, charset: str) -> str | None:
    """Decode `body`, returning None on failure so it is treated as corrupt rather than stored with altered text."""
    try:
        return body.decode(charset).removeprefix("\N{BYTE ORDER MARK}")
    except (UnicodeDecodeError, LookupError):
        return None
