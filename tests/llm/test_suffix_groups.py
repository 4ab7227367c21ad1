import random

from tarifflow.llm.suffix_groups import suffix_array


def test_order_equals_sorted_suffixes():
    rng = random.Random(8)
    texts = [b"", b"a", b"banana", b"ab" * 40, b"a" * 70, bytes(range(255, -1, -1))]
    texts += [bytes(rng.randrange(k) for _ in range(rng.randrange(30))) for k in (2, 3, 256) for _ in range(300)]
    for text in texts:
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
