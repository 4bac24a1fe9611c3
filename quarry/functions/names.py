"""Column-name normalisation (metadata only; no data passes through here)."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase, digits


def snake_case(name: str) -> str:
    """Lower-case words of a name, joined by '_'; punctuation is left out.

    A word ends at white space or '_', and before an A-Z that follows a
    lower-case letter or digit or that itself begins a lower-case run.
    """
    words = [""]
    for before, char, after in zip(" " + name, name, name[1:] + " "):
        capital = char in ascii_uppercase
        if char == "_" or char.isspace() or capital and (before in ascii_lowercase + digits or after in ascii_lowercase):
            words.append("")
        words[-1] += "".join(c for c in char.lower() if c.isalnum())
    return "_".join(filter(None, words))


def unique_names(names: Iterable[str]) -> list[str]:
    """Make names unique in order: a repeat gets '_2', '_3', ...; an empty name
    becomes 'column_<position>' (1-based)."""
    taken: set[str] = set()
    out = []
    for position, name in enumerate(names, start=1):
        if not name:
            name = f"column_{position}"
        candidate, suffix = name, 2
        while candidate in taken:
            candidate = f"{name}_{suffix}"
            suffix += 1
        taken.add(candidate)
        out.append(candidate)
    return out


def clean_names(names: Iterable[str]) -> list[str]:
    return unique_names(snake_case(n) for n in names)


def simple_name(name: str) -> str:
    """Trim, lowercase and turn each space into '_'; other punctuation stays."""
    return name.strip().lower().replace(" ", "_")
