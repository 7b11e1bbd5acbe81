"""Language model clients. Any picklable callable matching the :data:`Model` signature can be used."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

import requests

# Takes the JSON payload and a timeout in seconds, and returns the HTTP status and body.
# Raises ``TimeoutError`` or ``ConnectionError`` if no response is received.
Model = Callable[[str, float], tuple[int, str]]

_MAX_ERROR_LENGTH = 500

# Matches a credential in an error message by its prefix: an authorization scheme, a parameter name, or a URL's "//".
_CREDENTIAL_PATTERN = re.compile(
    r"""(\b(?:bearer|basic)\s+|(?:key|token|secret|password)["']?\s*[=:]\s*["']?|//(?=[^/\s]*@))[^\s"'&,;@]+""",
    re.IGNORECASE,
)


@dataclass
class HostedModel:
    """Client for a chat-completions endpoint. Each task gets its own copy, and so its own HTTP connection."""

    endpoint: str
    api_key: str = field(repr=False)

    def __call__(self, payload: str, timeout: float) -> tuple[int, str]:
        headers = {
            "Authorization": f"Bearer {self.api_key}",
            "Content-Type": "application/json",
        }
        try:
            response = self._http.post(
                self.endpoint, data=payload.encode(), headers=headers, timeout=timeout
            )
        except requests.Timeout as error:
            raise TimeoutError(str(error)) from error
        except requests.ConnectionError as error:
            raise ConnectionError(str(error)) from error
        return response.status_code, response.content.decode(errors="replace")

    @cached_property
    def _http(self) -> requests.Session:
        return requests.Session()


def error_text(error: Exception, model: Model) -> str:
    """Return the error message with the model's ``api_key`` and any other credential-like values redacted."""
    api_key = getattr(model, "api_key", None)
    return _CREDENTIAL_PATTERN.sub(
        r"\1***", str(error).replace(api_key, "***") if api_key else str(error)
    )


def echo_model(payload: str, timeout: float) -> tuple[int, str]:
    """Echo the question back, acting as an offline model stub for dry runs.

    To exercise error handling, it raises ``TimeoutError`` for long questions and ``ConnectionError`` for
    multiline ones.
    """
    question = json.loads(payload)["messages"][-1]["content"]
    if len(question) > _MAX_ERROR_LENGTH:
        raise TimeoutError
    if "\n" in question:
        raise ConnectionError
    return 200, question
