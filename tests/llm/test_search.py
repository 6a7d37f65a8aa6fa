"""One product scores many queries; its rounding loses none of the best documents."""

import numpy as np

from psephos.llm.search import B, K1, Shard


def test_groups_of_queries_get_their_exact_best():
    rng = np.random.default_rng(5)
    # made-up documents: a few words that most of them share, many rare ones, and copies that tie
    texts = [np.unique(np.append(rng.integers(0, 60, 40), rng.integers(60, 3000, 8))) for _ in range(700)]
    texts += texts[:30]
    doc, term = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts).astype(np.uint64)
    tf, length = rng.integers(1, 4, 3000)[term.astype(int)], np.array([len(t) for t in texts])
    shard = Shard(doc, term, tf, length, length.mean())
    assert 0 < shard.common.sum() < len(shard.terms)

    idf = rng.random(3000) * 5
    weights = np.zeros((len(texts), 3000))
    weights[doc, term.astype(int)] = tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[doc] / length.mean()))
    asked = [texts[i] for i in range(0, 700, 7)] + [np.array([5000])]
    query = np.repeat(np.arange(len(asked)), [len(t) for t in asked])
    words = np.concatenate(asked)
    of, found, score = shard.search(query, words.astype(np.uint64), idf[np.minimum(words, 2999)], 10)
    for q, t in enumerate(asked[:-1]):
        exact = weights[:, t] @ idf[t]
        assert np.allclose(score[of == q], exact[found[of == q]], rtol=1e-12)
        assert set(np.flatnonzero(exact > np.sort(exact)[-10] * (1 - 1e-12))) <= set(found[of == q])
        assert (of == q).sum() < 60
    assert not (of == len(asked) - 1).any()
