"""URL encoding and canonicalisation for WARC headers and the index."""

from __future__ import annotations

import re
import string
from urllib.parse import quote

_URL_PATTERN = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def encode_target_uri(url: str | None) -> str:
    """Percent-encode ``url`` as printable ASCII without spaces to prevent injection into headers or index lines."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def url_key(url: str | None) -> str:
    """Return a SURT-style key that sorts captures of the same page, and pages of the same domain, together.

    ``https://www.Example.org:443/a?y=2&x=1#top`` gives ``org,example)/a?x=1&y=2``.
    Non-URL text is only encoded and lowercased.
    """
    normalised_url = encode_target_uri(url).lower()
    if not (url_match := _URL_PATTERN.fullmatch(normalised_url)):
        return normalised_url
    scheme, host, port, path, query = url_match.groups()
    host_key = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    if port and port != _DEFAULT_PORTS.get(scheme):
        host_key += f":{port}"
    return f"{host_key}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )
