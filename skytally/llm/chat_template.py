"""Chat template rendering, parsing and escaping, based on the following grammar.

    conversation = turn*
    turn         = opener text closer  |  "[ROLE]" text "[TEXT]" text "[/ROLE]"

Text must not contain delimiters. They are escaped with numeric character references such as
``&#60;``, so the original delimiter does not remain as a substring that a tokenizer could match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

# Opening and closing delimiters for each role's turns.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Delimiters for all other roles: before the role name, before the text and after the text.
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

_CHAR_REFERENCE_PATTERN = re.compile(r"&#([0-9]{1,6});")


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the code point offsets of its text in the rendered string."""

    turn: Turn
    start: int
    end: int


class GrammarError(ValueError):
    """Raised when text cannot be parsed as a sequence of turns."""


def unescape(text: str) -> str:
    return _CHAR_REFERENCE_PATTERN.sub(lambda match: chr(int(match[1])), text)


class ChatTemplate:
    """Renderer and parser for a chat format defined by its role delimiters."""

    def __init__(
        self,
        role_delimiters: Mapping[str, tuple[str, str]] = ROLE_DELIMITERS,
        custom_role_delimiters: tuple[str, str, str] = CUSTOM_ROLE_DELIMITERS,
    ):
        self._frames = dict(role_delimiters)
        self._named_frame = custom_role_delimiters
        self._role_opened_by = {
            opener: role for role, (opener, _) in role_delimiters.items()
        }
        delimiters = {
            *custom_role_delimiters,
            *(d for pair in role_delimiters.values() for d in pair),
        }
        if (
            len({*self._role_opened_by, custom_role_delimiters[0]})
            <= len(role_delimiters)
            or "" in delimiters
        ):
            raise ValueError(
                "markers must not be empty, and each role needs its own opener"
            )
        delimiter_regex = "|".join(
            map(re.escape, sorted(delimiters, key=lambda d: (-len(d), d)))
        )
        self._marker = re.compile(delimiter_regex)
        # Patterns for increasing escape levels: no escaping, then the first character of each
        # delimiter or character reference, then "&" and every character used in a delimiter.
        self._conflicts = (
            None,
            re.compile(
                f"(?={delimiter_regex}|{_CHAR_REFERENCE_PATTERN.pattern}).", re.DOTALL
            ),
            re.compile(f"[&{re.escape(''.join(sorted(set(''.join(delimiters)))))}]"),
        )

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn], int]:
        """Render turns, escaping as needed so that they round-trip through the parser.

        Returns the rendered text, the parsed turns and the number of escaped turns.
        """
        escape_levels = [0] * len(turns)
        rendered_turns = [self._render_turn(turn, 0) for turn in turns]
        while True:
            text = "".join(rendered_turns)
            matched_turns = self._agreeing_turns(text, turns)
            if len(matched_turns) == len(turns):
                return text, matched_turns, sum(map(bool, escape_levels))
            failed_idx = len(matched_turns)
            escape_levels[failed_idx] += 1
            if escape_levels[failed_idx] == len(self._conflicts):
                raise GrammarError(
                    "the template's markers are ambiguous among themselves"
                )
            rendered_turns[failed_idx] = self._render_turn(
                turns[failed_idx], escape_levels[failed_idx]
            )

    def parse(self, text: str) -> Iterator[ParsedTurn]:
        """Parse rendered text in a single pass, raising ``GrammarError`` at the first error."""
        position = 0
        while position < len(text):
            opener = self._marker.match(text, position)
            if opener and opener[0] in self._role_opened_by:
                role = self._role_opened_by[opener[0]]
                start = opener.end()
                closer = self._frames[role][1]
            elif opener and opener[0] == self._named_frame[0]:
                separator = self._next_marker(text, opener.end(), self._named_frame[1])
                role = unescape(text[opener.end() : separator.start()])
                start = separator.end()
                closer = self._named_frame[2]
            else:
                raise GrammarError(f"no turn opens at character {position}")
            end, position = self._next_marker(text, start, closer).span()
            yield ParsedTurn(Turn(role, unescape(text[start:end])), start, end)

    def _next_marker(self, text: str, start: int, expected: str) -> re.Match:
        match = self._marker.search(text, start)
        if not match or match[0] != expected:
            raise GrammarError(
                f"{expected} should be the next marker after character {start}"
            )
        return match

    def _agreeing_turns(self, text: str, turns: Sequence[Turn]) -> list[ParsedTurn]:
        """Return the parsed turns up to the first parse error or mismatch with ``turns``."""
        matched_turns: list[ParsedTurn] = []
        try:
            for expected, parsed in zip(turns, self.parse(text)):
                if parsed.turn != expected:
                    break
                matched_turns.append(parsed)
        except GrammarError:
            return matched_turns
        return matched_turns

    def _render_turn(self, turn: Turn, escape_level: int) -> str:
        role, text = turn
        if pattern := self._conflicts[escape_level]:
            role, text = (
                pattern.sub(lambda match: f"&#{ord(match[0])};", field)
                for field in turn
            )
        if turn.role in self._frames:
            opener, closer = self._frames[turn.role]
            return opener + text + closer
        opener, separator, closer = self._named_frame
        return opener + role + separator + text + closer
