"""Chat templates: allowed role transitions, turn delimiters and loss masking."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, unquote

START, REJECTED = "start", "rejected"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as a role header, the text and the ``end`` delimiter.

    ``transitions`` defines a finite-state machine, mapping each state and allowed role to the next state.
    The initial state is ``START``, and a disallowed role leads to the absorbing ``REJECTED`` state. A complete
    conversation ends in a ``final`` state. Text from ``trained`` roles is included in the loss, as are their
    end delimiters if ``train_end`` is set. A role with no header uses its name wrapped in ``other_header``.

    Text is escaped by doubling backslashes and inserting one after the first character of any string in
    ``controls``, so that it cannot open or close a turn.
    """

    headers: Mapping[str, str]
    other_header: tuple[str, str]
    end: str
    controls: tuple[str, ...]
    transitions: Mapping[str, Mapping[str, str]]
    final: frozenset[str]
    trained: frozenset[str]
    train_end: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        delimiters = (self.end, self.other_header[0], *self.headers.values())
        if not all(delimiter.startswith(self.controls) for delimiter in delimiters):
            raise ValueError(
                "Every header and the end mark must begin with a control string."
            )
        if any(
            self.end.endswith(self.end[:length]) for length in range(1, len(self.end))
        ):
            raise ValueError(
                "The end mark must not end as it begins, or a text could run into it."
            )

    @cached_property
    def states(self) -> list[str]:
        """All states, with ``START`` first and ``REJECTED`` last."""
        target_states = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        return [
            START,
            *sorted((target_states | set(self.transitions)) - {START}),
            REJECTED,
        ]

    def run(self, state: str, roles: Iterable[str]) -> str:
        """Run the state machine over ``roles`` from ``state`` and return the resulting state."""
        for role in roles:
            state = self.transitions.get(state, {}).get(role, REJECTED)
        return state

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in ``text``."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(escaped: str) -> str:
        """Reverse ``escape`` to recover the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", escaped)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Format one turn as a list of (text, loss flag) segments."""
        header = self.headers.get(role) or quote(role, safe="").join(self.other_header)
        in_loss = role in self.trained
        return [
            (header, False),
            (self.escape(text), in_loss),
            (self.end, in_loss and self.train_end),
        ]

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text, yielding (role, text) for each turn."""
        for turn in formatted.split(self.end)[:-1]:
            matching_roles = [
                role for role, header in self.headers.items() if turn.startswith(header)
            ]
            if matching_roles:
                role = max(matching_roles, key=lambda role: len(self.headers[role]))
                yield role, self.unescape(turn.removeprefix(self.headers[role]))
            else:
                encoded_role, _, escaped = turn.removeprefix(
                    self.other_header[0]
                ).partition(self.other_header[1])
                yield unquote(encoded_role), self.unescape(escaped)


MARKDOWN_TEMPLATE = ChatTemplate(
    headers={
        "system": "### System: ",
        "user": "### User: ",
        "assistant": "### Assistant: ",
        "tool": "### Tool: ",
    },
    other_header=("### Role ", ": "),
    end="</turn>\n",
    controls=("###", "</turn>"),
    transitions={
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    final=frozenset({"answered"}),
    trained=frozenset({"assistant"}),
)
