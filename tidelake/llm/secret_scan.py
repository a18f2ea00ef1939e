"""Secret scanning: fixed patterns, and strings that a primed compressor can't predict.

Beside passwords, access keys and long hex strings found by pattern, long tokens that
stand near a word such as "bearer" or "private" are compressed with a dictionary made of
common identifiers and the text around them. A token that adds almost as many
compressed bytes as random characters would is reported. Tokens with no words between
them, such as the lines of a key, are near such a word together.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tidelake.llm.common import map_texts

WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SENSITIVE = re.compile(r"(?ai:auth|bearer|credential|private|passphrase|pwd|passw|secret|token|api.?key|signature|session)")
#: What may stand between adjoining tokens: escapes such as "\n", short dotted parts, and anything but words.
BETWEEN = re.compile(r"(?:\\[a-z]|\.\w+(?=\.)|\W)*")
KINDS = {"assign": 0, "access": 1, "hex": 2, "novel": 3}
#: Names that are common in code and configuration, so that tokens made of them compress well.
IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 configuration application authentication "
    "authorization controller repository development production environment description information implementation "
    "connection database username password session request response message service manager handler factory "
    "function return import export default static public private protected class interface string number boolean "
    "https://www.example.com/index.html user_id created_at updated_at access_token refresh_token client_secret"
)
AROUND = 256  # characters on either side that prime the compressor
NEAR = 48  # how far from a token a sensitive word may be


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, in characters, ordered by start and kind."""
    found = []
    low = text.lower()
    if any(w in low for w in WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS[s[0]]))


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that the span adds to its surroundings, per byte of the span."""
    around = text[max(0, start - AROUND) : start] + " " + text[end : end + AROUND]
    primer = zstandard.ZstdCompressionDict((IDENTIFIERS + around).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    press = zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False, write_checksum=False)
    span = text[start:end].encode()
    return (len(press.compress(span)) - len(press.compress(b""))) / len(span)


def adjoining(text: str) -> Iterator[list[tuple[int, int]]]:
    """Long tokens, grouped where no word stands between them."""
    group: list[tuple[int, int]] = []
    for m in LONG.finditer(text):
        if group and not BETWEEN.fullmatch(text, group[-1][1], m.start()):
            yield group
            group = []
        group.append(m.span())
    if group:
        yield group


def names_secret(text: str, start: int, end: int, least: float) -> bool:
    """Whether a token is, or has before "=", a name with a sensitive word; random characters can spell one too."""
    if not SENSITIVE.search(text, start, end):
        return False
    name = text[start:end].rstrip("=").rpartition("=")[0]
    return bool(SENSITIVE.search(name)) or novelty(text, start, end) < least


def merged(spans: list[tuple[str, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans, ordered by start, cover together."""
    starts: list[int] = []
    ends: list[int] = []
    for _, a, b in spans:
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


def novel_spans(text: str, known: list[tuple[str, int, int]], least: float) -> list[tuple[str, int, int]]:
    """Long tokens near a sensitive word that stay incompressible and touch no known span."""
    found = []
    starts, ends = merged(known)
    for group in adjoining(text):
        first, last = group[0][0], group[-1][1]
        near = SENSITIVE.search(text, max(0, first - NEAR), first) or SENSITIVE.search(text, last, last + NEAR)
        if not near and not any(names_secret(text, a, b, least) for a, b in group):
            continue
        for a, b in group:
            after = bisect_right(ends, a)  # the first known stretch that ends behind the token's start
            if (after == len(ends) or starts[after] >= b) and novelty(text, a, b) >= least:
                found.append(("novel", a, b))
    return found


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def find_secrets(docs: DataFrame, text: str = "text", least: float = 0.7, keep_text: bool = True) -> DataFrame:
    """``docs`` with the secrets found in every whole text.

    Adds ``n_assign``, ``n_access``, ``n_hex`` (spans of each fixed pattern), ``base_sha256``
    (digest of those spans) and ``spans``: all spans as ``kind:start:end``, comma-joined in
    order of start, in characters with the end left out. A token counts as novel from
    ``least`` added bytes per byte. Null text counts as empty and has no spans. These
    columns replace input columns of the same names.
    """

    def make():
        def compute(part: pa.RecordBatch) -> dict[str, object]:
            base, spans = [], []
            for value in part.column(part.schema.get_field_index(text)).to_pylist():
                own = base_spans(value or "")
                base.append(own)
                more = novel_spans(value or "", own, least)
                spans.append(listed(sorted(own + more, key=lambda s: (s[1], KINDS[s[0]]))))
            count = lambda kind: [sum(s[0] == kind for s in own) for own in base]
            return {
                "n_assign": count("assign"), "n_access": count("access"), "n_hex": count("hex"),
                "base_sha256": [hashlib.sha256(listed(own).encode()).hexdigest() for own in base], "spans": spans,
            }

        return compute

    fields = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs, text, fields, make, drop=() if keep_text else (text,))
