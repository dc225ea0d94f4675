"""The mixers that learn to predict tokens."""

import numpy as np

from fieldcast.llm.mixing import Mixer, TextMixer, TokenTree


def test_mixers_learn_weights_from_every_block():
    rng = np.random.default_rng(0)
    spelling, text, tree = Mixer(), TextMixer(), TokenTree([5, 3, 2])
    for block in range(54):
        before = spelling.weights.copy(), text.weights.copy()
        spelling.learn([bytes(rng.integers(97, 123, 3).tolist()) for _ in range(20)])
        text.learn_text(tree, rng.integers(0, 3, 50), np.arange(50))
        if block:  # nothing was seen before the first
            assert (spelling.weights != before[0]).any() and (text.weights != before[1]).any()


def test_probabilities_of_all_tokens_add_up_to_one():
    rng, tree, mixer = np.random.default_rng(1), TokenTree([40, 9, 7, 5, 2, 1, 1]), TextMixer()
    text = np.resize([0, 1, 0, 2, 0, 3, 4], 5000)
    text[::50] = rng.integers(0, 7, 100)
    mixer.learn_text(tree, text, np.arange(5000))
    # The same two tokens before each of the seven.
    texts = np.array([[3, 4, token] for token in range(7)])
    found = mixer.reader().probabilities(tree, texts.ravel(), np.tile(np.arange(3), 7)).reshape(7, 3)[:, 2]
    assert abs(found.sum() - 1) < 1e-5 and found[0] > 0.9
