"""Typed access to one section of a job file."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

# Matches a positive integer of one to nine digits.
POSITIVE_NUMBER = r"(?!0+(?![0-9]))[0-9]{1,9}"

# Names are used as folder names, so they cannot contain slashes or glob characters, or have a hidden-file prefix.
_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_NULL_LITERALS = ("", "~", "null")
_BOOLEAN_LITERALS = {
    "true": True,
    "yes": True,
    "on": True,
    "false": False,
    "no": False,
    "off": False,
}


class SettingsReader:
    """Reads settings by name, collecting validation errors in ``errors`` instead of raising."""

    def __init__(self, values: Mapping, section_path: str, errors: list[str]):
        self._unread = {
            name: value
            for name, value in values.items()
            if value is not None and value not in _NULL_LITERALS
        }
        self._place = section_path
        self._problems = errors
        self._children: list[SettingsReader] = []

    def refuse(self, message: str) -> None:
        self._problems.append(f"{self._place}: {message}")

    def refuse_unread(self) -> None:
        """Report unread settings as unknown, so that a misspelled filter setting cannot cause a full export."""
        for name in self._unread:
            self.refuse(f"unknown setting {name}")
        for child in self._children:
            child.refuse_unread()

    def _take(self, name: str, expected_type: type, required: bool = False):
        value = self._unread.pop(name, None)
        if value is None or value == []:
            return self.refuse(f"{name} is missing") if required else None
        return (
            value
            if isinstance(value, expected_type)
            else self.refuse(f"{name} has the wrong form")
        )

    def text(self, name: str, required: bool = False) -> str | None:
        value = self._take(name, str | int, required)
        return None if value is None else str(value)

    def texts(self, name: str, required: bool = False) -> tuple[str, ...]:
        """Read a list of strings, treating a single string as a one-element list."""
        value = self._take(name, str | list, required) or []
        return (value,) if isinstance(value, str) else tuple(map(str, value))

    def name(self, name: str, required: bool = False) -> str | None:
        value = self.text(name, required)
        if value is not None and not _NAME_PATTERN.fullmatch(value):
            self.refuse(
                f"{name} may only hold letters, digits, '_', '-' and '.', and starts with a letter or digit"
            )
        return value

    def number(self, name: str, default: int | None = None) -> int | None:
        value = self.text(name)
        if value is None:
            return default
        if not re.fullmatch(POSITIVE_NUMBER, value):
            return self.refuse(
                f"{name} must be a positive number of at most nine digits, not {value!r}"
            )
        return int(value)

    def choice(
        self,
        name: str,
        choices: Sequence[str],
        default: str | None = None,
        required: bool = False,
    ) -> str | None:
        """Read a setting that must match one of ``choices``, case-insensitively."""
        value = self.text(name, required)
        if value is None:
            return default
        lookup = {choice.lower(): choice for choice in choices}
        return lookup.get(value.lower()) or self.refuse(
            f"{name} must be one of {', '.join(choices)}, not {value!r}"
        )

    def flag(
        self, name: str, default: bool | None = None, required: bool = False
    ) -> bool | None:
        return _BOOLEAN_LITERALS.get(
            self.choice(name, tuple(_BOOLEAN_LITERALS), required=required), default
        )

    def options(self, name: str) -> dict[str, str]:
        """Read a mapping of string options that are passed through without validation."""
        return {
            option: str(value)
            for option, value in (self._take(name, Mapping) or {}).items()
        }

    def section(self, name: str) -> SettingsReader | None:
        return self._child(self._take(name, Mapping), f"{self._place}.{name}")

    def sections(self, name: str, required: bool = False) -> list[SettingsReader]:
        entries = self._take(name, list, required) or []
        if not all(entry and isinstance(entry, Mapping) for entry in entries):
            self.refuse(f"{name} has the wrong form")
            return []
        return [
            self._child(entry, f"{name}[{index}]")
            for index, entry in enumerate(entries, 1)
        ]

    def part(self, *names: str) -> SettingsReader | None:
        """Extract the named settings from this section into a child reader."""
        return self._child(
            {name: self._unread.pop(name) for name in names if name in self._unread},
            self._place,
        )

    def _child(
        self, values: Mapping | None, section_path: str
    ) -> SettingsReader | None:
        if not values:
            return None
        self._children.append(SettingsReader(values, section_path, self._problems))
        return self._children[-1]
