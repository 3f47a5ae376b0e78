"""Convert between object keys and file paths.

An object's path normally equals its key, which is what readers expect. However, a key can be any string, whereas
a file system rejects empty or very long names, hides or resolves names that begin with a dot, and cannot give a file
and a folder the same name. Only path segments that hit these restrictions are escaped, and the escaping is reversible.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

_ESCAPE_PREFIX = "%escaped~"
_SPECIAL_CHARS = re.compile(r"[%\x00]")
# Literal percent signs in an escaped name are always encoded, so this marker cannot collide with its content.
_CONTINUATION_MARKER = "%-"
_ESCAPED_NAME = re.compile(
    rf"(?<![^/])(?:{_ESCAPE_PREFIX}[^/]*{_CONTINUATION_MARKER}/)*{_ESCAPE_PREFIX}[^/]*"
)
_MAX_NAME_BYTES = 255
_CHUNK_PATTERN = re.compile(r".{1,60}", re.DOTALL)


def _is_safe_file_name(name: str) -> bool:
    return (
        0 < len(name.encode()) <= _MAX_NAME_BYTES
        and "\0" not in name
        and not name.startswith((".", _ESCAPE_PREFIX))
    )


def _escape_name(name: str, is_folder: bool) -> str:
    """Escape a name in chunks that fit the length limit. Folders get a suffix to avoid collisions with files."""
    chunks = (
        _SPECIAL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", chunk)
        for chunk in _CHUNK_PATTERN.findall(name)
    )
    return (
        _ESCAPE_PREFIX
        + f"{_CONTINUATION_MARKER}/{_ESCAPE_PREFIX}".join(chunks)
        + "%+" * is_folder
    )


def key_to_path(
    key: str, is_taken: Callable[[str, bool], bool] = lambda path, is_folder: False
) -> str:
    """Return the relative storage path for an object key.

    ``is_taken`` checks whether a path needed for a folder already exists as a file, or vice versa.
    """
    path, names = "", key.split("/")
    for offset_from_leaf, name in enumerate(names, 1 - len(names)):
        is_safe = _is_safe_file_name(name) and not is_taken(
            path + name, bool(offset_from_leaf)
        )
        path += (
            name if is_safe else _escape_name(name, bool(offset_from_leaf))
        ) + "/" * bool(offset_from_leaf)
    return path


def path_to_key(path: str) -> str:
    """Return the object key for a relative storage path."""

    def unescape(match: re.Match) -> str:
        return unquote(
            match[0]
            .removeprefix(_ESCAPE_PREFIX)
            .replace(f"{_CONTINUATION_MARKER}/{_ESCAPE_PREFIX}", "")
            .removesuffix("%+")
        )

    return _ESCAPED_NAME.sub(unescape, path)
