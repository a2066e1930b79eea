"""Regex-based PII detectors that run in time linear in the text length."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Matches an ASCII letter, an ASCII digit or any non-ASCII character.
TERM_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


class Mention(NamedTuple):
    """A detected entity and its span in the text, in code points with an exclusive end."""

    kind: str
    start: int
    end: int
    entity: str


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping matches of `pattern` that pass the `accepts` validator.

    A rejected match is dropped, and its span is not rescanned. `canonical` normalizes matched
    values. `hint` is an RE2 prefilter that must match every text containing a mention; other texts
    are skipped. `run` is the repeated character class that the pattern starts with, if any. A
    pattern that fails at the start of such a run fails throughout it, so the rest is skipped.
    """

    kind: str
    pattern: str
    hint: str = ""
    run: str = ""
    accepts: Callable[[str], bool] = bool
    canonical: Callable[[str], str] = str.lower

    def mentions(self, text: str) -> Iterator[Mention]:
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}") if self.run else match_regex
        )
        end = 0
        while match := match_regex.match(text, end) or search_regex.search(text, end):
            if not match[0]:
                raise ValueError(f"the pattern for {self.kind} matches the empty text")
            end = match.end()
            if self.accepts(match[0]):
                yield Mention(
                    self.kind, *match.span(), f"{self.kind}:{self.canonical(match[0])}"
                )


def build_term_detector(kind: str, terms: Iterable[str]) -> Detector:
    """Build a case-insensitive detector for sensitive words or phrases, e.g. names or diagnoses."""
    alternation = "|".join(map(re.escape, sorted(terms, key=len, reverse=True)))
    pattern = f"(?<!{TERM_CHARACTER})(?i:{alternation})(?!{TERM_CHARACTER})"
    return Detector(kind, pattern, hint=f"(?i){alternation}")


def find_mentions(
    texts: pa.Array, detectors: Sequence[Detector]
) -> dict[int, list[Mention]]:
    """Map each matching text's row index to its mentions, ordered by detector, then start."""
    mentions_by_row: dict[int, list[Mention]] = {}
    for detector in detectors:
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, detector.hint)
        ).tolist():
            for mention in detector.mentions(texts[row].as_py()):
                mentions_by_row.setdefault(row, []).append(mention)
    return mentions_by_row


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _normalize_ip_address(address: str) -> str:
    return ".".join(octet.lstrip("0") or "0" for octet in address.split("."))


def _is_valid_ip_address(address: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet) <= 255
        for octet in _normalize_ip_address(address).split(".")
    )


def _is_valid_card_number(number: str) -> bool:
    """Return whether the number has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(number)[::-1]
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(digits))
    return (
        16 <= len(digits) <= 19 and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


PII_DETECTORS = (
    Detector(
        "email",
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        run="[A-Za-z0-9._%+-]",
    ),
    Detector(
        "ip",
        r"[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        run="[0-9]",
        accepts=_is_valid_ip_address,
        canonical=_normalize_ip_address,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]([ -]?[0-9]){15}",
        accepts=_is_valid_card_number,
        canonical=_extract_digits,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        accepts=lambda number: 8 <= len(_extract_digits(number)) <= 15,
        canonical=_extract_digits,
    ),
)
