"""Small made-up tables for the corpus operators, odd rows included."""

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean petal quartz ridge".split()


def sentence(seed: int, length: int) -> str:
    """Made-up text: a fixed pseudo-random walk over the word list."""
    out, state = [], seed * 7919 + 1
    for _ in range(length):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(WORDS[(state >> 8) % len(WORDS)])
    return " ".join(out)


ODD_TEXTS = [None, "", " \t\n", "word", "Two WORDS", "  \x1c ", "é" * 50, "字界" * 40, "🙂 ok 🙂", "a" * 5000,
             "▁ under ▁", "\x00nul", "UPPER lower Ünï", "</s> <unk> <0x41>", "  double  spaces  "]
