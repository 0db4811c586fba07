"""Render and parse conversation turns, escaping message text so it cannot be mistaken for a marker."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a conversation as ``begin`` followed by each message wrapped in its role's ``markers``.

    For any other role, the role name is written between the first two ``other`` markers, and the third closes the
    message. Markers in message text are escaped by replacing their first character with a character reference, such
    as ``&#60;``. An ampersand before ``#`` is escaped the same way, which makes the escaping reversible. The loss mask
    covers messages from ``trained_role``.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_role: str = "assistant"

    @property
    def _controls(self) -> str:
        all_markers = [
            self.begin,
            *self.other,
            *(marker for pair in self.markers.values() for marker in pair),
        ]
        return "|".join(map(re.escape, sorted(all_markers, key=len, reverse=True)))

    def escape(self, text: str) -> str:
        return re.sub(
            f"&#|{self._controls}",
            lambda match: f"&#{ord(match[0][0])};{match[0][1:]}",
            text,
        )

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"&#([0-9]+);", lambda match: chr(int(match[1])), text)

    def render(
        self, turns: Iterable[tuple[str, str]], is_start: bool = True
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, text)`` turns and return the string with its loss mask as code point ranges."""
        parts, loss_mask = [self.begin * is_start], []
        offset = len(parts[0])
        for role, text in turns:
            opening, closing = self.markers.get(role) or (
                self.escape(role).join(self.other[:2]),
                self.other[2],
            )
            body = self.escape(text)
            if role == self.trained_role:
                loss_mask.append(
                    (offset + len(opening), offset + len(opening) + len(body))
                )
            parts.append(opening + body + closing)
            offset += len(parts[-1])
        return "".join(parts), loss_mask

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a string produced by `render` back into ``(role, text)`` turns."""
        role_by_marker = {opening: role for role, (opening, _) in self.markers.items()}
        segments = re.split(f"({self._controls})", formatted)
        turns = []
        custom_role = ""
        for marker, text in zip(segments[1::2], segments[2::2]):
            if marker == self.other[0]:
                custom_role = self.unescape(text)
            elif marker == self.other[1] or marker in role_by_marker:
                turns.append(
                    (role_by_marker.get(marker, custom_role), self.unescape(text))
                )
        return turns
