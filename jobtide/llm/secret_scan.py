"""Detect credentials in text, including under nested URL, Unicode, base64 and compression encodings."""

import base64
import bz2
import hashlib
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobtide.llm.batches import Batches, map_batches
from jobtide.llm.columns import valid_utf8_text
from jobtide.operators.skew import repartition_small_scan

# Maps each kind of secret to its regex and the minimum length of its capture group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
UNDECODED = "undecoded"
# A text's decoded layers may total this many characters, plus a multiple of the text's length.
DECODE_BUDGET_CHARS = 4 << 20
DECODE_BUDGET_PER_CHAR = 64

_KIND_ORDER = {kind: rank for rank, kind in enumerate([*SECRET_PATTERNS, UNDECODED])}
_URL_ESCAPE = r"%[0-9A-Fa-f]{2}"
_CODE_POINT_ESCAPE = (
    r"(?:\\u|%u)[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#[xX][0-9A-Fa-f]{1,5};|&#[0-9]{1,6};"
)
# Full-width and zero-width characters, and their three-byte UTF-8 form inside a decoded layer.
_OBFUSCATED_CHAR = (
    "[\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}\N{ZERO WIDTH SPACE}-\N{ZERO WIDTH JOINER}"
    "\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}]|[\xe2\xef][\x80-\xbf]{2}"
)
_UTF16 = r"(?:[ -~]\x00){16,}"
_BASE64 = r"(?:[A-Za-z0-9+/_-]{60,}\r?\n)+[A-Za-z0-9+/_-]*|[A-Za-z0-9+/_-]{16,}"
# Magic bytes and decompressor factory for each compression format.
_COMPRESSION_FORMATS = {
    "gzip": (r"\x1f\x8b\x08", partial(zlib.decompressobj, 31)),
    "zlib": (r"\x78[\x01\x5e\x9c\xda]", zlib.decompressobj),
    "bzip2": (r"BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": (r"\xfd7zXZ\x00", partial(lzma.LZMADecompressor, memlimit=128 << 20)),
}
_STREAM_CHUNK_BYTES = 64


class Finding(NamedTuple):
    """A secret's span in the original text, in code points, and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


class _Layer(NamedTuple):
    """Decoded text (bytes as Latin-1), with each character's source span in the original text."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    path: tuple[str, ...]

    def child(
        self, encoding: str, text: str, first: np.ndarray | int, last: np.ndarray | int
    ) -> "_Layer":
        """Return a child layer whose characters are decoded from characters `first` to `last` of this layer."""
        starts, ends = (
            np.broadcast_to(bound, len(text))
            for bound in (self.starts[first], self.ends[last])
        )
        return _Layer(text, starts, ends, (*self.path, encoding))

    def finding(self, kind: str, start: int, end: int) -> Finding:
        """Return a finding for a span of this layer, mapped back to the original text."""
        return Finding(
            kind, int(self.starts[start]), int(self.ends[end - 1]), self.path
        )


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Apply `find_secrets` to each row's full `text`, returning `doc_id` and `secrets`.

    Null or empty text has no findings. Rows are scanned independently regardless of id, other columns are
    ignored, and empty input gives empty output. The result contains positions, never the secret values.
    """
    texts = repartition_small_scan(
        documents.select(col("doc_id").cast("long"), valid_utf8_text())
    )
    finding_type = "struct<kind:string,start:long,end:long,layers:array<string>>"
    return map_batches(
        texts, _scan_batches, f"doc_id long, secrets array<{finding_type}>"
    )


def find_secrets(text: str) -> list[Finding]:
    """Return the deduplicated findings in `text` and its decoded layers, sorted by start, kind and end.

    Decoding continues until no new layer appears. Layers with the same content and source span as an
    earlier one are skipped, which prevents cycles. Encoded text that exceeds the decode budget is not
    silently ignored: its full span is reported with the kind `undecoded`.
    """
    positions = np.arange(len(text) + 1, dtype=np.int32)
    worklist = deque([_Layer(text, positions[:-1], positions[1:], ())])
    seen = set()
    findings = {}
    budget = DECODE_BUDGET_CHARS + DECODE_BUDGET_PER_CHAR * len(text)
    while worklist:
        layer = worklist.popleft()
        for finding in _matches(layer):
            findings.setdefault(finding[:3], finding)
        for child in _decode_layer(layer, budget):
            undecoded_finding = child.finding(UNDECODED, 0, len(child.text))
            dedup_key = (
                undecoded_finding[:3],
                hashlib.sha256(child.text.encode(errors="surrogatepass")).digest(),
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(child.text) > budget:
                findings.setdefault(undecoded_finding[:3], undecoded_finding)
            else:
                budget -= len(child.text)
                worklist.append(child)
    return sorted(
        findings.values(),
        key=lambda finding: (finding.start, _KIND_ORDER[finding.kind], finding.end),
    )


def _matches(layer: _Layer) -> Iterator[Finding]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, layer.text, re.ASCII):
            if len(match[1]) >= min_length:
                yield layer.finding(kind, *match.span())


def _decode_layer(layer: _Layer, budget: int) -> Iterator[_Layer]:
    decoded = (
        _decode_escapes(
            layer, "url", _URL_ESCAPE, lambda escape: chr(int(escape[1:], 16))
        ),
        _decode_escapes(layer, "unicode", _CODE_POINT_ESCAPE, _decode_code_point),
        _decode_escapes(layer, "unicode", _OBFUSCATED_CHAR, _deobfuscate_char),
        _decode_utf16(layer),
        _decode_base64(layer),
        _decompress_streams(layer, budget),
    )
    return (child for layers in decoded for child in layers if child.text)


def _decode_code_point(escape: str) -> str:
    is_decimal = escape.startswith("&#") and escape[2].isdigit()
    return chr(int(escape[2:].strip("xX;"), 10 if is_decimal else 16))


def _deobfuscate_char(disguise: str) -> str:
    char = disguise if len(disguise) == 1 else disguise.encode("latin-1").decode()
    return (
        ""
        if unicodedata.category(char) == "Cf"
        else unicodedata.normalize("NFKC", char)[0]
    )


def _decode_escapes(
    layer: _Layer, encoding: str, pattern: str, decode: Callable[[str], str]
) -> Iterator[_Layer]:
    """Yield a child layer with each escape sequence decoded to one character or removed."""
    if not re.search(pattern, layer.text):
        return
    start_mask, end_mask = np.ones((2, len(layer.text)), bool)

    def replace(escape: re.Match) -> str:
        char, (start, end) = decode(escape[0]), escape.span()
        start_mask[start + len(char) : end] = end_mask[start : end - len(char)] = False
        return char

    text = re.sub(pattern, replace, layer.text)
    yield layer.child(encoding, text, start_mask, end_mask)


def _decode_utf16(layer: _Layer) -> Iterator[_Layer]:
    for match in re.finditer(_UTF16, layer.text) if "\0" in layer.text else ():
        char_starts = np.arange(*match.span(), 2)
        yield layer.child("utf16", match[0][::2], char_starts, char_starts + 1)


def _decode_base64(layer: _Layer) -> Iterator[_Layer]:
    """Decode each match at all four alignments, since it may start with unrelated text such as a URL path."""
    for match in re.finditer(_BASE64, layer.text):
        char_codes = np.frombuffer(match[0].encode(), np.uint8)
        digit_indices = np.flatnonzero(char_codes > ord(" "))
        for alignment in range(4):
            aligned_indices = digit_indices[
                alignment : len(digit_indices)
                - ((len(digit_indices) - alignment) % 4 == 1)
            ]
            decoded = base64.urlsafe_b64decode(
                char_codes[aligned_indices].tobytes() + b"=="
            )
            first_digits = np.arange(len(decoded)) * 4 // 3
            positions = match.start() + aligned_indices
            yield layer.child(
                "base64",
                decoded.decode("latin-1"),
                positions[first_digits],
                positions[first_digits + 1],
            )


def _decompress_streams(layer: _Layer, budget: int) -> Iterator[_Layer]:
    """Decompress the readable part of each stream, limiting its output to `budget` + 1 bytes."""
    for encoding, (magic, make_decompressor) in _COMPRESSION_FORMATS.items():
        for header in re.finditer(magic, layer.text):
            decompressor = make_decompressor()
            decoded = bytearray()
            end = header.start()
            while (
                not decompressor.eof
                and end < len(layer.text)
                and len(decoded) <= budget
            ):
                chunk = layer.text[end : end + _STREAM_CHUNK_BYTES].encode(
                    "latin-1", "replace"
                )
                try:
                    decoded += decompressor.decompress(chunk, budget + 1 - len(decoded))
                except (zlib.error, lzma.LZMAError, OSError):
                    break
                end += len(chunk) - len(decompressor.unused_data)
            if decoded:
                yield layer.child(
                    encoding, decoded.decode("latin-1"), header.start(), end - 1
                )


def _scan_batches(batches: Batches) -> Batches:
    pattern_specs = (*SECRET_PATTERNS.values(), *_COMPRESSION_FORMATS.values())
    prefilter = "|".join(
        [
            *(pattern for pattern, _ in pattern_specs),
            _URL_ESCAPE,
            _CODE_POINT_ESCAPE,
            _OBFUSCATED_CHAR,
            _UTF16,
            _BASE64,
        ]
    )
    finding_type = pa.struct(
        zip(
            Finding._fields,
            [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())],
        )
    )
    for batch in batches:
        candidate_mask = pc.match_substring_regex(batch["text"], prefilter).to_pylist()
        findings = [
            find_secrets(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(batch["text"], candidate_mask)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "secrets": pa.array(findings, pa.list_(finding_type)),
            }
        )
