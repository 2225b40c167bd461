r"""Byte-level BPE pre-tokenisation, implemented as a parallel scan instead of a regular expression.

The pieces (pre-tokens) are the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class that encodes the two characters of lookahead the pattern needs.
Each class defines a transition function of a small finite-state machine. Function composition is
associative, so a prefix scan computes the state at every character in a few doubling steps.
"""

from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np

from orderstrata.llm import texts
from orderstrata.llm.texts import Texts, translate


class PieceState(IntEnum):
    """Scanner state, describing what has been consumed of the current piece."""

    COMPLETE = 0
    LETTERS = 1
    NUMBERS = 2
    SYMBOLS = 3
    WHITE_SPACE = 4
    LEADING_BLANK = 5
    ONE_LETTER_DUE = 6
    TWO_LETTERS_DUE = 7


class CharClass(IntEnum):
    """Character class, determined by the character and its lookahead."""

    LETTER = 0
    NUMBER = 1
    SYMBOL = 2
    WHITE_SPACE = 3
    # U+0020 followed by non-whitespace; it becomes the prefix of the next piece.
    LEADING_BLANK = 4
    # Other whitespace followed by non-whitespace, or the newline separating the texts of a block.
    LONE_SPACE = 5
    # The apostrophe in 's, 't, 'm and 'd (short), or in 're, 've and 'll (long).
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


_RUN_STATES = {
    CharClass.LETTER: PieceState.LETTERS,
    CharClass.NUMBER: PieceState.NUMBERS,
    CharClass.SYMBOL: PieceState.SYMBOLS,
}
_START_STATES = {
    CharClass.LEADING_BLANK: PieceState.LEADING_BLANK,
    CharClass.LONE_SPACE: PieceState.COMPLETE,
    CharClass.SHORT_CONTRACTION: PieceState.ONE_LETTER_DUE,
    CharClass.LONG_CONTRACTION: PieceState.TWO_LETTERS_DUE,
}
_CLASS_OF_KIND = {
    texts.OTHER: CharClass.SYMBOL,
    texts.SPACE: CharClass.WHITE_SPACE,
    texts.NUMBER: CharClass.NUMBER,
    texts.MARK: CharClass.SYMBOL,
    texts.LETTER: CharClass.LETTER,
}


def piece_offsets(block: Texts) -> np.ndarray:
    """Return the byte offsets of a block's piece boundaries. Each separator newline is a piece."""
    is_char_start = block.data & 0xC0 != 0x80
    classes = _classify_characters(block, is_char_start)
    prev_states = np.concatenate(
        [np.uint8([PieceState.COMPLETE]), _scan_states(classes)[:-1]]
    )
    starts_piece = np.array(
        [
            _transition(state, char_class)[1]
            for state, char_class in product(PieceState, CharClass)
        ]
    )
    is_boundary = np.append(is_char_start, True)
    is_boundary[:-1][is_char_start] = translate(
        prev_states * len(CharClass) + classes, starts_piece
    ).view(bool)
    return np.flatnonzero(is_boundary)


def _transition(state: PieceState, char_class: CharClass) -> tuple[PieceState, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state == PieceState.TWO_LETTERS_DUE and char_class == CharClass.LETTER:
        return PieceState.ONE_LETTER_DUE, False
    if state == PieceState.ONE_LETTER_DUE and char_class == CharClass.LETTER:
        return PieceState.COMPLETE, False
    if char_class in _RUN_STATES:
        return _RUN_STATES[char_class], state not in (
            _RUN_STATES[char_class],
            PieceState.LEADING_BLANK,
        )
    if char_class == CharClass.WHITE_SPACE:
        return PieceState.WHITE_SPACE, state != PieceState.WHITE_SPACE
    is_apostrophe = char_class in (
        CharClass.SHORT_CONTRACTION,
        CharClass.LONG_CONTRACTION,
    )
    if is_apostrophe and state in (PieceState.SYMBOLS, PieceState.LEADING_BLANK):
        return PieceState.SYMBOLS, False
    return _START_STATES[char_class], True


def _classify_characters(block: Texts, is_char_start: np.ndarray) -> np.ndarray:
    """Return the ``CharClass`` of every character."""
    first_bytes = block.data[is_char_start]
    kinds = block.kinds[is_char_start]
    class_by_kind = np.array([_CLASS_OF_KIND[kind] for kind in sorted(_CLASS_OF_KIND)])
    classes = translate(kinds, class_by_kind).copy()

    is_space = kinds == texts.SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    is_blank = first_bytes[last_spaces] == ord(" ")
    classes[last_spaces] = np.where(
        is_blank, CharClass.LEADING_BLANK, CharClass.LONE_SPACE
    )
    separators = block.offsets[1:] - 1
    classes[separators - np.searchsorted(block.continuations, separators)] = (
        CharClass.LONE_SPACE
    )

    apostrophes = np.flatnonzero(first_bytes == ord("'"))
    for char_class, suffixes in (
        (CharClass.SHORT_CONTRACTION, (b"s", b"t", b"m", b"d")),
        (CharClass.LONG_CONTRACTION, (b"re", b"ve", b"ll")),
    ):
        lookahead = texts.read_bytes(first_bytes, apostrophes + 1, len(suffixes[0]))
        suffix_codes = [int.from_bytes(suffix, "little") for suffix in suffixes]
        classes[apostrophes[np.isin(lookahead, suffix_codes)]] = char_class
    return classes


def _scan_states(classes: np.ndarray) -> np.ndarray:
    """Return the state after every character, using an inclusive scan over transition functions.

    After ``n`` steps, each position holds the composed function of the ``2 ** n`` characters ending
    there. Once that function is constant, earlier characters have no effect; two or three steps
    usually suffice.
    """
    function_by_class, composition_table = _transition_functions()
    function_ids = translate(classes, function_by_class).copy()
    function_ids[0] = composition_table[PieceState.COMPLETE, function_ids[0]]
    stride = 1
    while function_ids.max() >= len(PieceState):
        pairs = (
            function_ids[:-stride] * np.uint16(len(composition_table))
            + function_ids[stride:]
        )
        function_ids[stride:] = composition_table.take(pairs)
        stride *= 2
    return function_ids


@cache
def _transition_functions() -> tuple[np.ndarray, np.ndarray]:
    """Assign an id to every transition function that a character sequence can produce.

    A constant function's id equals its output state. Returns the function id of each class and a
    composition table whose entry ``[i, j]`` is the id of applying ``i`` and then ``j``.
    """

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    class_functions = [
        tuple(_transition(state, char_class)[0] for state in PieceState)
        for char_class in CharClass
    ]
    functions = list(
        dict.fromkeys(
            [*((state,) * len(PieceState) for state in PieceState), *class_functions]
        )
    )
    while new_functions := {
        compose(*pair) for pair in product(functions, class_functions)
    } - set(functions):
        functions += sorted(new_functions)
    function_ids = {function: index for index, function in enumerate(functions)}
    composition_table = [
        [function_ids[compose(first, second)] for second in functions]
        for first in functions
    ]
    return np.uint8([function_ids[function] for function in class_functions]), np.uint8(
        composition_table
    )
