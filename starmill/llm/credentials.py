"""Secret detection and redaction, with structural validation of candidates.

Three heuristic patterns flag likely secrets. In addition, base64 and hex candidates are decoded
and reported only if they parse as a private key, a JWT or Basic auth credentials.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starmill.llm.documents import apply_text_udf
from starmill.llm.key_formats import (
    classify_encrypted_key,
    decode_base64,
    is_basic_auth,
    classify_private_key,
    count_jwt_parts,
)

HEURISTIC_KINDS = ("assign", "access", "hex")

_MIN_ASSIGNED_CHARACTERS = 12
_MAX_NESTED_ENCODINGS = 2
# Whitespace, including escaped line breaks in JSON and source code.
_WHITESPACE_PATTERN = r"(?:\s|\\[rn])"
_KEY_LABEL = "(?:[A-Z0-9]+ )?PRIVATE KEY(?: BLOCK)?"
# A header never has two hyphens in a row, so a failed match stops before the next key begins.
_HEADER_LINE = rf"{_WHITESPACE_PATTERN}*[A-Za-z]+(?:-[A-Za-z]+)?: (?:-?[^-\r\n\\])*(?:[\r\n]|\\[rn])"
_ARMOURED_KEY = (
    rf"-----BEGIN {_KEY_LABEL}-----((?:{_HEADER_LINE})*)((?:[A-Za-z0-9+/=]|{_WHITESPACE_PATTERN})+)"
    rf"-----END {_KEY_LABEL}-----"
)
_FINAL_CHECKSUM = r"=[A-Za-z0-9+/]{4}$"
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, confirmed: boolean>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "confirmed": pa.bool_(),
    }
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add a ``secrets`` array of ``kind, start, end, confirmed`` findings, without a shuffle.

    Offsets are zero-based code points, with an exclusive end. The heuristic kinds are ``assign``
    (12 or more characters assigned to a sensitive name, which is included in the span), ``access``
    (an AWS access key ID) and ``hex`` (16 or more hex digits). Any other kind names a successfully
    parsed format. Parsed findings are ``confirmed``, as are heuristic findings that overlap them.

    Findings are sorted by start, with ties in the order of the kinds above. Null and empty texts
    have none. Each row is scanned independently and in full. Overwrites any ``secrets`` column.
    """
    return documents.withColumn(
        "secrets", apply_text_udf(_scan_for_secrets, _FINDINGS_SCHEMA)
    )


def redact_secrets(
    documents: DataFrame, confirmed_only: bool = False, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each group of overlapping findings with ``mask``. Null text stays null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row, spans in _detect_spans_by_row(texts).items():
            text, segments, cursor = texts[row].as_py(), [], 0
            for _, start, end, confirmed in _resolve_findings(spans):
                if confirmed or not confirmed_only:
                    segments += [text[cursor:start]] if start >= cursor else []
                    cursor = max(cursor, end)
            results[row] = mask.join([*segments, text[cursor:]])
        return pa.array(results, pa.string())

    return documents.withColumn(
        "text", coalesce(apply_text_udf(redact_batch, "string"), "text")
    )


def _detect_assignment(match: re.Match) -> Iterator[_Span]:
    if len(match[2]) >= _MIN_ASSIGNED_CHARACTERS:
        yield _Span("assign", *match.span())


def _detect_armoured_key(match: re.Match) -> Iterator[_Span]:
    if kind := _classify_key_file(*match.groups()):
        yield _Span(kind, *match.span())


def _classify_key_file(headers: str, body: str) -> str | None:
    data = decode_base64(
        re.sub(_FINAL_CHECKSUM, "", re.sub(_WHITESPACE_PATTERN, "", body))
    )
    return classify_private_key(data) or classify_encrypted_key(headers, data)


def _detect_base64_keys(match: re.Match) -> Iterator[_Span]:
    """Detect a line-wrapped key, allowing a last line of prose, or fall back to one key per line."""
    lines = [
        (line[1], match.start() + line.start(1), match.start() + line.end(1))
        for line in re.finditer(rf"{_WHITESPACE_PATTERN}*([^\s\\]+)", match[0])
    ]
    for key_lines in (lines, lines[:-1]):
        if len(key_lines) > 1 and (
            kind := _classify_decoded_key(
                decode_base64("".join(x[0] for x in key_lines))
            )
        ):
            yield _Span(kind, match.start(), key_lines[-1][2])
            return
    for encoded, start, end in lines:
        if kind := _classify_decoded_key(decode_base64(encoded)):
            yield _Span(kind, start, end)


def _detect_hex_key(match: re.Match) -> Iterator[_Span]:
    if kind := _classify_decoded_key(bytes.fromhex(match[0].replace(":", ""))):
        yield _Span(kind, *match.span())


def _detect_jwt(match: re.Match) -> Iterator[_Span]:
    parts = match[0].split(".")
    if num_parts := count_jwt_parts(parts):
        kind = "signed_token" if num_parts == 3 else "encrypted_token"
        yield _Span(
            kind, match.start(), match.start() + len(".".join(parts[:num_parts]))
        )


def _detect_jwk(match: re.Match) -> Iterator[_Span]:
    if '"kty"' in match[0] and (kind := classify_private_key(match[0].encode())):
        yield _Span(kind, *match.span())


def _detect_basic_auth(match: re.Match) -> Iterator[_Span]:
    if is_basic_auth(decode_base64(match[1])):
        yield _Span("basic_login", *match.span(1))


def _classify_decoded_key(data: bytes) -> str | None:
    """Return the key type of decoded bytes, unwrapping a nested key file or base64 encoding."""
    for _ in range(_MAX_NESTED_ENCODINGS):
        if (kind := classify_private_key(data)) or not data.isascii():
            return kind
        if armoured_match := re.search(_ARMOURED_KEY, data.decode()):
            return _classify_key_file(*armoured_match.groups())
        data = decode_base64(re.sub(_WHITESPACE_PATTERN, "", data.decode()))
    return classify_private_key(data)


# Maps each candidate pattern to a detector that turns a match into findings. Patterns must behave
# the same in RE2, which prefilters the texts, and in ``re``, which then locates the matches.
_DETECTORS = {
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""": (
        _detect_assignment
    ),
    r"AKIA[A-Z0-9]{14,}": lambda match: [_Span("access", *match.span())],
    r"[0-9a-f]{16,}": lambda match: [_Span("hex", *match.span())],
    _ARMOURED_KEY: _detect_armoured_key,
    rf"[\w+/-]{{60,}}(?:{_WHITESPACE_PATTERN}+[\w+/-]{{60,}})*(?:{_WHITESPACE_PATTERN}+[A-Za-z0-9+/]+)?=*": _detect_base64_keys,
    r"[0-9A-Fa-f]{2}(?::?[0-9A-Fa-f]{2}){38,}": _detect_hex_key,
    r"\be[wy][\w-]{14,}[\w.-]*": _detect_jwt,
    r'\{\s*"[^{}]*\}': _detect_jwk,
    r"(?i)\bbasic +([A-Za-z0-9+/]{8,}=*)": _detect_basic_auth,
}


def _detect_spans_by_row(texts: pa.Array) -> dict[int, list[_Span]]:
    spans_by_row = defaultdict(list)
    for pattern, detector in _DETECTORS.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                spans_by_row[row].extend(detector(match))
    return spans_by_row


def _resolve_findings(spans: list[_Span]) -> list[tuple[str, int, int, bool]]:
    """Return sorted findings, dropping parsed spans nested in another, such as a key's body."""
    parsed_spans = [span for span in spans if span.kind not in HEURISTIC_KINDS]
    parsed_spans.sort(key=lambda span: (span.start, -span.end))
    max_ends = accumulate((span.end for span in parsed_spans), max, initial=0)
    outermost = [
        span for span, max_end in zip(parsed_spans, max_ends) if span.end > max_end
    ]

    def is_confirmed(span: _Span) -> bool:
        index = bisect_left(
            outermost, span.end, key=lambda parsed_span: parsed_span.start
        )
        return index > 0 and outermost[index - 1].end > span.start

    findings = [*(span for span in spans if span.kind in HEURISTIC_KINDS), *outermost]
    return [
        (*span, is_confirmed(span))
        for span in sorted(findings, key=lambda span: span.start)
    ]


def _scan_for_secrets(texts: pa.Array) -> pa.Array:
    spans = _detect_spans_by_row(texts)
    rows = [
        _resolve_findings(spans[row]) if row in spans else []
        for row in range(len(texts))
    ]
    return pa.array(rows, pa.list_(_FINDING_ARROW_TYPE))
