"""Words of letters, digits and non-ASCII characters, with A-Z in lower case."""

from __future__ import annotations


def _kept(byte: int) -> int:
    if 65 <= byte <= 90:
        return byte + 32
    return byte if byte == 10 or byte >= 128 or chr(byte).isalnum() else 32


#: What each byte of a UTF-8 text becomes: separators turn into spaces, line feeds stay.
_TABLE = bytes(map(_kept, range(256)))


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_TABLE).split()


def plain_lines(text: bytes) -> list[list[bytes]]:
    """The words of each line."""
    return [line.split() for line in text.translate(_TABLE).split(b"\n")]
