import gc
import weakref
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from vitalis.llm import pieces


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


def test_a_dropped_model_is_freed(model):
    gc.disable()
    try:
        own = pieces.Pieces(model)
        assert own.apart("a ", " b") in (True, False)
        left = weakref.ref(own)
        del own
        assert left() is None
    finally:
        gc.enable()


def texts():
    rng = Random(3)
    words = ["the", "report", "Bevölkerung", "été", "  ", "\n", "x=1;", "文書", "🙂", "▁", "committee's", "aaaaaaaaaaaa", "\x00"]
    return ["", " ", "a", "  a  ", *(" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(150))]


def test_ids_equal_the_library_in_any_chunks(model, documents):
    given = [None, *texts(), "no-spaces" * 40]
    library = SentencePieceProcessor(model_proto=model)
    docs = documents(given)
    for size in (1 << 16, 20, 33):
        found = pieces.encode_documents(docs.union(docs), model, chunk=size).collect()
        assert len(found) == 2 * len(given)
        for row in found:
            text = given[row.doc_id] or ""
            assert row.ids == library.encode(text), text
            assert row.n_tokens == len(row.ids) and row.exact == (library.decode(row.ids) == text)
            assert row.exact or "\u2581" in text  # the library reads this character as a space
    assert pieces.encode_documents(docs.limit(0), model).count() == 0
