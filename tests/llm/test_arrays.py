"""Tests for word hashing. All words are synthetic."""

import pyarrow as pa

from swipewatch.llm.arrays import tokenize_words


def get_word_codes(texts):
    return tokenize_words(pa.array(texts)).code.tolist()


def test_word_hash_depends_on_every_byte():
    for length in [*range(1, 42), 1000]:
        words = [
            "a" * length,
            *("a" * pos + "b" + "a" * (length - pos - 1) for pos in range(length)),
        ]
        assert len(set(get_word_codes(words))) == len(words)


def test_long_word_hash_depends_on_character_order_but_not_context():
    word, swapped = (
        "".join(letter * 4 for letter in letters) for letters in ("äöüß", "äüöß")
    )
    word_hash, swapped_hash, _, in_context_hash, _ = get_word_codes(
        [word, "", swapped, f"x {word},{'y' * 30}"]
    )
    assert word_hash == in_context_hash != swapped_hash


def test_only_alphanumeric_and_non_ascii_are_word_characters():
    for character in map(chr, range(300)):
        is_word_char = character.isalnum() or not character.isascii()
        assert len(get_word_codes([f"a{character}b"])) == (1 if is_word_char else 2)
