"""Letters that are easily taken for something else."""

import os
import sys

import numpy as np

from learnpulse.llm.language_id import find_words
from learnpulse.llm.tokenization import WordIds


def test_every_letter_before_a_stop_has_the_librarys_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = WordIds(path)
    letters = [c for c in map(chr, range(0x20, 0x30000)) if c.isalnum()]
    texts = [c + stop for c in letters for stop in ".,"]
    expected = ids.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    wrong = [t for t, e in zip(texts, expected, strict=True) if ids.encode(t) != np.array(e.ids, "<u4").tobytes()]
    assert wrong == []


def test_number_signs_are_no_words():
    assert find_words("½ ² x² ⅷ 3 _ one") == ["x²", "one"]
    assert not any(find_words(c) for c in map(chr, range(sys.maxunicode)) if not c.isalpha())
