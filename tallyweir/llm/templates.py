"""Normalize texts to templates by replacing numbers, names and units with typed slots.

"Tom drove 12 miles" and "Anna Berg drove 7.5 km" both become "NAME drove NUMBER UNIT".
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweir.llm.texts import TextBuffer, split_alphanumeric, hash_strings

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion dozen
""".split()

# Units of length, speed, mass, volume, time, money and proportion. Plurals in "s" also match.
UNITS = """
mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches foot feet ft yard mile
mph kph mg g kg gram kilogram ton tonne ounce oz pound lb ml l milliliter liter litre cup pint quart
gallon second sec minute min hour hr h day week month year cent dollar euro yen rupee usd eur
percent degree
""".split()

# Words that commonly start sentences and questions, so capitalization does not imply a name.
SENTENCE_STARTERS = """
a an the this that these those each every all some no i you he she it we they his her its their
there what which who whom whose when where why how if then and but or so as after before while at
by for from in of on to with is are was were do does did can could will would find compute
calculate solve given let suppose
""".split()


class TokenizedTexts(NamedTuple):
    """Tokens for a batch of texts: the hash of each lowercased word and its token kind."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    @property
    def symbols(self) -> np.ndarray:
        """Comparison keys: the word hash for literals and the token kind for slots."""
        return np.where(self.kinds == LITERAL, self.values, self.kinds)


def tokenize_texts(texts: TextBuffer) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return the texts as literal tokens, ignoring case and punctuation, and as template tokens.

    A name is a capitalized word not in `SENTENCE_STARTERS`. A unit only matches after a number.
    Names or numbers separated by a single space merge into one slot with the last word's value.
    """
    words = split_alphanumeric(texts)
    lowercased = pc.utf8_lower(words.distinct)

    def is_in(vocabulary: list[str]) -> np.ndarray:
        return np.asarray(
            pc.is_in(lowercased, value_set=pa.array(vocabulary, lowercased.type))
        )

    first_char = pc.utf8_slice_codeunits(words.distinct, 0, 1)
    is_number = np.asarray(pc.utf8_is_digit(first_char)) | is_in(NUMBER_WORDS)
    is_name = np.asarray(pc.utf8_is_upper(first_char)) & ~is_in(SENTENCE_STARTERS)
    kinds = np.select([is_number, is_name], [NUMBER, NAME], LITERAL).astype(np.uint8)[
        words.codes
    ]
    hashes = hash_strings(lowercased)[words.codes]

    continues_text = np.ones(len(kinds) + 1, bool)
    continues_text[words.bounds] = False
    is_unit = is_in([*UNITS, *(f"{unit}s" for unit in UNITS)])[words.codes]
    kinds[1:][is_unit[1:] & (kinds[:-1] == NUMBER) & continues_text[1:-1]] = UNIT

    same_slot_kind = (kinds[:-1] == kinds[1:]) & (kinds[1:] != LITERAL)
    pairs = np.flatnonzero(same_slot_kind & continues_text[1:-1])
    gap_starts = words.ends[pairs]
    merged_indices = pairs[
        (words.starts[pairs + 1] == gap_starts + 1)
        & (texts.data[gap_starts] == ord(" "))
    ]
    bounds = words.bounds - np.searchsorted(merged_indices, words.bounds)
    template = TokenizedTexts(
        np.delete(hashes, merged_indices), np.delete(kinds, merged_indices), bounds
    )
    return TokenizedTexts(hashes, np.zeros_like(kinds), words.bounds), template
