"""Compile license templates in SPDX markup into word-level automata.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose text that may be omitted as a whole, and can be nested.
``<<var;name="holder";words="1,12">>`` matches any 1 to 12 words. All other words are mandatory.
"""

import itertools
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from tillwise.errors import SettingError
from tillwise.llm.words import Words, alphabet, split_words

# Everything but ASCII punctuation, spaces and control characters. Assumes A-Z have already been lowercased.
WORD_CHARS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

# Minimum and maximum word count for a replaceable region with no ``words`` attribute.
DEFAULT_WORD_RANGE = (0, 20)

_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_ANY_WORD = None


class _Optional(NamedTuple):
    parts: list


class _Replaceable(NamedTuple):
    fewest: int
    most: int


class TokenAutomaton:
    """A linear NFA whose states each match a literal word or any word. Epsilon transitions skip optional parts."""

    def __init__(self, parts: Sequence, direction: int):
        self.reads: list[int | None] = []
        self.shortcuts: dict[int, list[int]] = {}
        self._add(parts, direction)

    def _add(self, parts: Sequence, direction: int) -> None:
        for part in parts[::direction]:
            start_state = len(self.reads)
            if isinstance(part, _Optional):
                self._add(part.parts, direction)
                self.shortcuts.setdefault(start_state, []).append(len(self.reads))
            elif isinstance(part, _Replaceable):
                self.reads += [_ANY_WORD] * part.most
                for state in range(start_state + part.fewest, len(self.reads)):
                    self.shortcuts.setdefault(state, []).append(len(self.reads))
            else:
                self.reads.append(part)

    def run(self, words: Sequence[int]) -> tuple[int, int] | None:
        """Return (literals matched, words consumed) for the shortest match with the most literals, or None."""
        best, active = None, {0: 0}
        for num_consumed in itertools.count():
            active = self._with_shortcuts(active)
            accept_score = active.pop(len(self.reads), -1)
            if accept_score > (best[0] if best else -1):
                best = accept_score, num_consumed
            if not active or num_consumed == len(words):
                return best
            active = {
                state + 1: num_matched + (self.reads[state] is not _ANY_WORD)
                for state, num_matched in active.items()
                if self.reads[state] in (_ANY_WORD, words[num_consumed])
            }

    def _with_shortcuts(self, active: dict[int, int]) -> dict[int, int]:
        worklist = list(active)
        for state in worklist:
            for target in self.shortcuts.get(state, ()):
                if active[state] > active.get(target, -1):
                    active[target] = active[state]
                    worklist.append(target)
        return active


class Template(NamedTuple):
    """A template's anchor (longest run of mandatory words), automata for either side of it, and literal word count."""

    anchor: list[int]
    backward: TokenAutomaton
    forward: TokenAutomaton
    num_words: int

    def match(
        self, words: Sequence[int], anchor_start: int
    ) -> tuple[int, int, float] | None:
        """Match outward from the anchor. Return (first word index, last word index, template coverage), or None."""
        anchor_end = anchor_start + len(self.anchor)
        before = self.backward.run(words[:anchor_start][::-1])
        after = self.forward.run(words[anchor_end:])
        if not (before and after):
            return None
        coverage = (before[0] + len(self.anchor) + after[0]) / self.num_words
        return anchor_start - before[1], anchor_end + after[1] - 1, coverage


def compile_template(markup: str) -> Template:
    """Compile SPDX markup into a matcher. The markup must have balanced tags and at least one mandatory word."""
    parts = _parse(enumerate(_TAG_PATTERN.split(markup)), is_nested=False)
    region_indices = [
        index for index, part in enumerate(parts) if not isinstance(part, int)
    ]
    before, after = max(
        itertools.pairwise([-1, *region_indices, len(parts)]),
        key=lambda run: run[1] - run[0],
    )
    anchor = parts[before + 1 : after]
    if not anchor:
        raise SettingError(f"a template needs a mandatory word: {markup!r}")
    backward = TokenAutomaton(parts[: before + 1], -1)
    forward = TokenAutomaton(parts[after:], 1)
    tokens = backward.reads + anchor + forward.reads
    return Template(anchor, backward, forward, len(tokens) - tokens.count(_ANY_WORD))


def tokenize_texts(texts: pa.Array, word_chars: Sequence[int]) -> Words:
    """Lowercase ASCII letters and split the texts into words for template matching."""
    return split_words(pc.ascii_lower(texts), word_chars)


def _parse(segments: Iterator[tuple[int, str]], is_nested: bool) -> list:
    """Parse alternating text and tag segments into word hashes and regions."""
    parts = []
    for index, segment in segments:
        tag = segment.split(";")[0].strip()
        if index % 2 == 0:
            parts += (
                tokenize_texts(pa.array([segment]), alphabet(WORD_CHARS))
                .hashes()
                .tolist()
            )
        elif tag == "beginOptional":
            parts.append(_Optional(_parse(segments, is_nested=True)))
        elif tag == "endOptional" and is_nested:
            return parts
        elif tag == "var":
            limits = re.search(r'words="(\d+),(\d+)"', segment)
            parts.append(
                _Replaceable(
                    *(
                        sorted(map(int, limits.groups()))
                        if limits
                        else DEFAULT_WORD_RANGE
                    )
                )
            )
        else:
            raise SettingError(
                f"a template has an unknown or unpaired tag: <<{segment}>>"
            )
    if is_nested:
        raise SettingError("a template has <<beginOptional>> without <<endOptional>>")
    return parts
