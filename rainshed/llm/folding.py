"""Text normalization that folds obfuscated spellings (homoglyphs and leetspeak) to a canonical form."""

import re
import unicodedata

# Cyrillic and Greek letters and Latin variants that look like a Latin letter. The letter l is also folded to i,
# because the digit 1 can represent either.
_HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "вВьЬβΒʙ",
    "c": "сСϲᴄ",
    "d": "ԁᴅ",
    "e": "еЕεΕᴇ",
    "g": "ɡɢ",
    "h": "һнНΗʜ",
    "i": "lLіІӏιΙıɪʟ",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "m": "мМΜᴍ",
    "n": "пηΝɴ",
    "o": "оОοΟᴏ",
    "p": "рРρΡᴘ",
    "r": "гʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υᴜ",
    "v": "νѵᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}
_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
# Leetspeak digits and symbols used in place of letters.
_LEET_TO_LETTERS = str.maketrans("01345789@$!", "oieastbgasi")
_SYMBOLS_TO_SPACES = str.maketrans("@$!", "   ")
_LEET_PATTERN = re.compile(r"[0-9@$!]+")
# Invisible format characters, and marks that do not compose with their base letter, such as strikethroughs.
_IGNORED_CATEGORIES = ("Cf", "Me")


class _CharacterFoldCache(dict):
    """A lazily populated translation table that maps each code point to its folded form."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(chr(code_point))
        if category in _IGNORED_CATEGORIES or 0x0300 <= code_point <= 0x036F:
            folded = ""
        elif category[0] in "LMN" or character in "@$!":
            folded = _HOMOGLYPH_TO_LATIN.get(character) or _HOMOGLYPH_TO_LATIN.get(
                lower := character.lower()[0], lower
            )
        else:
            folded = " "
        self[code_point] = folded
        return folded


_FOLD_CACHE = _CharacterFoldCache()


def _decode_leetspeak(match: re.Match) -> str:
    """Decode leetspeak adjacent to a letter, dropping a word's trailing symbols and leading ``@`` (mentions) or ``!``."""
    text, run = match.string, match[0]
    after_letter = text[match.start() - 1].isalpha()
    before_letter = text[match.end()].isalpha()
    if not (after_letter or before_letter):
        return run.translate(_SYMBOLS_TO_SPACES)
    run = run if before_letter else run.rstrip("@$!")
    return (run if after_letter else run.lstrip("@!")).translate(_LEET_TO_LETTERS)


def fold_text(text: str) -> str:
    """Lowercase the text, replace homoglyphs and leetspeak, and surround each word with single spaces.

    Punctuation separates words. Accents are preserved because they distinguish words in many languages.
    """
    folded = f" {unicodedata.normalize('NFKC', text)} ".translate(_FOLD_CACHE)
    return " ".join(["", *_LEET_PATTERN.sub(_decode_leetspeak, folded).split(), ""])
