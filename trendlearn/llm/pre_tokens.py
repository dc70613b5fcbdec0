"""Split texts into pre-tokens, which byte-level BPE encodes independently.

Regex letter and digit classes depend on the Unicode version. Splitting follows Unicode 16, which
tiktoken uses, so that newer versions of ``regex`` produce the same token ids.
"""

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Hexadecimal code points of the letters and digits assigned after Unicode 16.
_RECENT_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_UNICODE_PATTERN = "[{}]".format(
    "".join(
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in _RECENT_UNICODE_RANGES.split()
    )
)
_NONCHARACTER = chr(0xFFFF)


def split_texts(texts: pa.Array, pattern: str) -> tuple[list[int], pa.Array]:
    """Return the match count per text and a flat binary array of all matches in order."""
    split = regex.compile(pattern).findall
    has_recent_chars = pc.match_substring_regex(
        texts, _RECENT_UNICODE_PATTERN
    ).to_pylist()
    pre_tokens = [
        _split_as_unassigned(text, pattern) if needs_masking else split(text)
        for text, needs_masking in zip(texts.to_pylist(), has_recent_chars)
    ]
    return (
        list(map(len, pre_tokens)),
        pa.array(pre_tokens, pa.list_(pa.binary())).flatten(),
    )


def _split_as_unassigned(text: str, pattern: str) -> list[str]:
    masked = regex.sub(_RECENT_UNICODE_PATTERN, _NONCHARACTER, text)
    return [
        text[match.start() : match.end()] for match in regex.finditer(pattern, masked)
    ]
