"""The cheapest edits that make a sequence of turns alternate, on grammar-compressed sequences.

A sequence has one letter a turn for its role and fault. Re-Pair replaces
frequent neighbours by new symbols, again and again. Every symbol has one
matrix: the least cost, and the edits, from each state of the conversation to
each other one over all turns that the symbol stands for. A new symbol's
matrix is the min-plus product of its two parts, so each is worked out once
for all conversations that hold it. Edits are kept as ropes that share parts.

Letters of the edits: K keep, R change the role, D delete, I insert a turn.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

ROLES, FAULTS = "sua", ["", "blank", "duplicate", "truncated"]
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn; and where a role leads from each.
STATES, USER_SAID, ENDS = range(4), 2, (0, 3)
FOLLOWS = {"s": [1, None, None, None], "u": [2, 2, None, 2], "a": [None, None, 3, None]}

#: New symbols begin here; the letters of turns lie below.
FIRST_SYMBOL = 256


def letter(role: str, fault: str) -> str:
    """The letter of a turn, by its role's first character and its fault."""
    return chr(65 + 4 * ROLES.find(role[:1] or " ") + 4 + FAULTS.index(fault))


def turn_of(char: str) -> tuple[str, str]:
    """The role's initial (a space if it is no known one) and the fault behind a letter."""
    role, fault = divmod(ord(char) - 65, 4)
    return (" " + ROLES)[role], FAULTS[fault]


class Rope:
    """A string as a tree whose parts are shared; equal strings have equal ``code``."""

    __slots__ = ("length", "code", "text", "parts")
    PRIME, BASE = 2**61 - 1, 1_000_003

    def __init__(self, text: str = "", parts: tuple[Rope, Rope] | None = None):
        self.text, self.parts = text, parts
        if parts:
            self.length = parts[0].length + parts[1].length
            self.code = (parts[0].code * pow(self.BASE, parts[1].length, self.PRIME) + parts[1].code) % self.PRIME
        else:
            self.length, self.code = len(text), reduce(lambda code, c: (code * self.BASE + ord(c)) % self.PRIME, text, 0)

    def __add__(self, other: Rope) -> Rope:
        return Rope(parts=(self, other)) if self.length and other.length else self if self.length else other

    def __str__(self) -> str:
        out, left = [], [self]
        while left:
            rope = left.pop()
            if rope.parts:
                left += rope.parts[::-1]
            else:
                out.append(rope.text)
        return "".join(out)

    def __lt__(self, other: Rope) -> bool:
        """Whether this string comes first in ASCII order; equal parts are skipped whole."""
        mine, theirs = [self], [other]
        while mine and theirs:
            a, b = mine.pop(), theirs.pop()
            if (a.length, a.code) == (b.length, b.code):
                continue
            if a.parts and (a.length >= b.length or not b.parts):
                mine += a.parts[::-1]
                theirs.append(b)
            elif b.parts:
                theirs += b.parts[::-1]
                mine.append(a)
            else:
                size = min(a.length, b.length)
                if a.text[:size] != b.text[:size]:
                    return a.text < b.text
                mine += [Rope(a.text[size:])] if a.length > size else []
                theirs += [Rope(b.text[size:])] if b.length > size else []
        return not mine and bool(theirs)


Matrix = list[list[tuple[int, Rope] | None]]


def better(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The cheaper way, of equally cheap ones the first in ASCII order.

    Two equally cheap ways over the same turns never begin with each other,
    since what one had more would be inserts, which cost. So the best way
    through a state is made of the best ways to it and from it.
    """
    if a is None or b is None:
        return a or b
    return b if b[0] < a[0] or (b[0] == a[0] and b[1] < a[1]) else a


def product(left: Matrix, right: Matrix) -> Matrix:
    """The best ways over what ``left`` stands for, then what ``right`` does."""
    out: Matrix = []
    for row in left:
        ways = [None] * len(STATES)
        for middle, first in enumerate(row):
            if first:
                for end, second in enumerate(right[middle]):
                    if second:
                        ways[end] = better(ways[end], (first[0] + second[0], first[1] + second[1]))
        out.append(ways)
    return out


def insert_matrix() -> Matrix:
    """Ways without a turn of the conversation: up to two inserted ones."""
    out: Matrix = [[None] * len(STATES) for _ in STATES]
    for state in STATES:
        at = state
        for count in range(3):
            out[state][at] = out[state][at] or (INSERT * count, Rope("I" * count))
            at = next_said(at)
    return out


def next_said(state: int) -> int:
    """The state after the only turn that may be added here, the user's or the assistant's."""
    return 3 if state == USER_SAID else USER_SAID


INSERTS = insert_matrix()


def turn_matrix(char: str) -> Matrix:
    """Ways over one turn, inserts before it included."""
    role, fault = turn_of(char)
    out: Matrix = [[None] * len(STATES) for _ in STATES]
    for state in STATES:
        out[state][state] = (DELETE, Rope("D"))
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault else 0
            changed, kept = next_said(state), FOLLOWS[role][state] if role in FOLLOWS else None
            out[state][changed] = better(out[state][changed], (REROLE + extra, Rope("R")))
            if kept is not None:
                out[state][kept] = better(out[state][kept], (extra, Rope("K")))
    return product(INSERTS, out)


def compress(letters: str, rules: list[str]) -> str:
    """Replace each rule's pair by its symbol, in the order in which the rules were found."""
    for k, pair in enumerate(rules):
        letters = letters.replace(pair, chr(FIRST_SYMBOL + k))
    return letters


def count_pairs(letters: str, rules: list[str]) -> Counter:
    packed = compress(letters, rules)
    return Counter(map(str.__add__, packed, packed[1:]))


class Repairs:
    """Finds the cheapest edits of letter sequences, with one matrix for every symbol of a grammar."""

    def __init__(self, rules: list[str]):
        self.rules, self.known = rules, {chr(65 + k): turn_matrix(chr(65 + k)) for k in range(4 * (len(ROLES) + 1))}
        for k, (first, second) in enumerate(rules):
            self.known[chr(FIRST_SYMBOL + k)] = product(self.known[first], self.known[second])

    def edits(self, letters: str) -> tuple[int, str]:
        """The least cost and the edits of a sequence of turns."""
        ways: Matrix = [[(0, Rope()), None, None, None]]
        for symbol in compress(letters, self.rules):
            ways = product(ways, self.known[symbol])
        ways = product(ways, INSERTS)
        cost, rope = reduce(better, [ways[0][state] for state in ENDS])
        return cost, str(rope)
