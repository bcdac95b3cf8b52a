"""Word boundaries of two public tokenizer families, found by finite-state scans.

Both split patterns read letters, numbers, other signs and white space in runs, and take the
endings of contractions ('s 't 're 've 'm 'll 'd) as words. What a regular expression would
look ahead for is put into the symbol of a byte first; the rest is an automaton.
"""

from __future__ import annotations

import numpy as np

from catfold.llm import spans

#: Symbols beside the classes of ``spans``: an apostrophe in front of a one- or two-letter
#: ending, and white space that ends its run, as a space or otherwise.
SHORT_ENDING, LONG_ENDING, LAST_SPACE, LAST_GAP = range(5, 9)
KINDS = 9
#: States: nothing open, in letters, numbers or signs, one or two letters of an ending to go,
#: after a space that belongs to the next word, in white space.
FRESH, LETTERS, NUMBERS, SIGNS, ONE_LEFT, TWO_LEFT, JOINED, GAP = range(8)


def _automaton(rules: dict[int, dict[int, tuple[int, bool]]], others: dict[int, tuple[int, bool]]):
    """Transitions and word starts by symbol and state; symbols from KINDS on begin a text."""
    go, begins = np.zeros((2 * KINDS, 8), np.uint8), np.zeros((2 * KINDS, 8), bool)
    for kind in range(KINDS):
        for state in range(8):
            if kind == spans.INNER:
                go[kind, state] = state
            else:
                go[kind, state], begins[kind, state] = rules.get(kind, {}).get(state, others[kind])
        go[kind + KINDS], begins[kind + KINDS] = go[kind, FRESH], begins[kind, FRESH]
    return go, begins


_ENDINGS = {ONE_LEFT: (FRESH, False), TWO_LEFT: (ONE_LEFT, False)}
#: White space in front of a word belongs to it if it is one space; more makes a word of its own.
BYTE_LEVEL = _automaton(
    {spans.LETTER: {LETTERS: (LETTERS, False), JOINED: (LETTERS, False), **_ENDINGS},
     spans.NUMBER: {NUMBERS: (NUMBERS, False), JOINED: (NUMBERS, False)},
     **{kind: {SIGNS: (SIGNS, False), JOINED: (SIGNS, False)}
        for kind in (spans.OTHER, SHORT_ENDING, LONG_ENDING)},
     spans.SPACE: {GAP: (GAP, False)}},
    {spans.LETTER: (LETTERS, True), spans.NUMBER: (NUMBERS, True), spans.OTHER: (SIGNS, True),
     SHORT_ENDING: (ONE_LEFT, True), LONG_ENDING: (TWO_LEFT, True), spans.SPACE: (GAP, True),
     LAST_SPACE: (JOINED, True), LAST_GAP: (FRESH, True)})
#: White space belongs to no word, and each number sign is a word.
WORD_LEVEL = _automaton(
    {spans.LETTER: {LETTERS: (LETTERS, False), **_ENDINGS},
     **{kind: {SIGNS: (SIGNS, False)} for kind in (spans.OTHER, SHORT_ENDING, LONG_ENDING)}},
    {spans.LETTER: (LETTERS, True), spans.NUMBER: (FRESH, True), spans.OTHER: (SIGNS, True),
     SHORT_ENDING: (ONE_LEFT, True), LONG_ENDING: (TWO_LEFT, True),
     **{kind: (GAP, False) for kind in (spans.SPACE, LAST_SPACE, LAST_GAP)}})


def _symbols(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    symbols = spans.byte_classes(data)
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    starts = np.concatenate([first, np.ones(3, bool)])
    quotes = np.flatnonzero(data == ord("'"))
    quotes = quotes[~starts[quotes + 1]]
    one = np.isin(padded[quotes + 1], np.frombuffer(b"stmd", np.uint8))
    symbols[quotes[one]] = SHORT_ENDING
    two = quotes[~starts[quotes + 2]]
    pairs = padded[two + 1].astype(np.int32) << 8 | padded[two + 2]
    symbols[two[np.isin(pairs, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG_ENDING
    gaps = np.flatnonzero(symbols == spans.SPACE)
    after = gaps + np.where(data[gaps] < 0xC0, 1, np.where(data[gaps] < 0xE0, 2, 3))
    ends = ~starts[after] & (np.concatenate([symbols, np.full(3, spans.SPACE, np.uint8)])[after] != spans.SPACE)
    gaps = gaps[ends]
    symbols[gaps] = np.where(data[gaps] == 0x20, LAST_SPACE, LAST_GAP)
    return symbols


def words(data: np.ndarray, offsets: np.ndarray, automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the words, and the word offset of each text."""
    (go, begins), skips_gaps = automaton, automaton is WORD_LEVEL
    first = spans.first_flags(len(data), offsets)
    symbols = _symbols(data, first) + np.where(first[:-1], KINDS, 0).astype(np.uint8)
    states = spans.scanned_states(symbols, go)
    at = symbols.astype(np.int32) * 8 + states
    is_start = begins.ravel()[at]
    parts = is_start | first[:-1]
    if skips_gaps:
        parts |= go.ravel()[at] == GAP
    breaks = np.flatnonzero(parts)
    chosen = np.flatnonzero(is_start[breaks])
    starts = breaks[chosen]
    return starts, np.append(breaks, len(data))[chosen + 1], np.searchsorted(starts, offsets)
