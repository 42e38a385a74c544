"""A small gated recurrent network that predicts the next symbol of a text.

Symbols belong to classes. The output is a softmax over the classes and, for
classes with several symbols, one over the symbols of the class. All weights
lie in one vector, so that networks trained apart can be averaged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Units of the state; most texts learned from side by side; steps that errors are carried back.
UNITS, STREAMS, STEPS = 16, 512, 16
#: Updates of the weights that little text is cut up for.
LEAST_UPDATES = 200
#: Rate of the weight updates, and how much they remember of earlier slopes and of their squares.
RATE, MOMENTUM, SPREAD = 0.01, 0.9, 0.99
#: The symbol that ends a text. After it the state starts anew.
END = 0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


class Network:
    """``groups`` classes of ``members`` symbols each come first, then ``singles`` symbols that are each a class."""

    def __init__(self, groups: int, members: int, singles: int, units: int = UNITS):
        self.groups, self.members, self.singles, self.units = groups, members, singles, units
        self.shapes = {
            "inputs": (groups * members + singles, 3 * units),
            "recurrent": (units, 3 * units),
            "classes": (units + 1, groups + singles),
            "symbols": (groups, units + 1, members),
        }
        self.size = sum(int(np.prod(s)) for s in self.shapes.values())
        #: The class of each symbol.
        self.classes = np.append(np.repeat(np.arange(groups), members), np.arange(groups, groups + singles)).astype(np.int16)

    def parts(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """The weight matrices, as views of the vector."""
        found, at = {}, 0
        for name, shape in self.shapes.items():
            found[name] = weights[at : (at := at + int(np.prod(shape)))].reshape(shape)
        return found

    def start(self, counts: Sequence[float], seed: int = 7) -> np.ndarray:
        """Weights that predict each symbol by its count, whatever came before."""
        weights = np.random.default_rng(seed).normal(0, 0.1, self.size).astype(np.float32)
        parts, shared = self.parts(weights), self.groups * self.members
        grouped = np.asarray(counts[:shared], float).reshape(self.groups, self.members) + 1e-3
        parts["symbols"][:, -1] = np.log(grouped / grouped.sum(axis=1, keepdims=True))
        totals = np.concatenate([grouped.sum(axis=1), np.asarray(counts[shared:], float) + 1e-3])
        parts["classes"][-1] = np.log(totals / totals.sum())
        return weights

    def step(self, p: dict[str, np.ndarray], state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what its slope is made of."""
        n = self.units
        seen, kept = p["inputs"][symbols], state @ p["recurrent"]
        gates = sigmoid(seen[:, : 2 * n] + kept[:, : 2 * n])
        new = np.tanh(seen[:, 2 * n :] + gates[:, n:] * kept[:, 2 * n :])
        following = new + gates[:, :n] * (state - new)
        following[symbols == END] = 0
        return following, state, gates, new, kept[:, 2 * n :]

    def predict(
        self, p: dict[str, np.ndarray], states: np.ndarray, symbols: np.ndarray, slopes: dict[str, np.ndarray] | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """The log-probability of each symbol after its state.

        With ``slopes``, those of the output weights are added there, and the
        states' slopes are returned.
        """
        sloped, classes = slopes is not None, self.classes[symbols]
        # a last column of ones meets the row of biases
        states = np.concatenate([states, np.ones((len(states), 1), np.float32)], axis=1)
        found, share = _choose(states, p["classes"], classes, sloped)
        back = None
        if sloped:
            slopes["classes"] += states.T @ share
            back = share @ p["classes"][:-1].T
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(self.groups + 1))
        for group in np.flatnonzero(np.diff(bounds)):
            rows = order[bounds[group] : bounds[group + 1]]
            some = states[rows]
            log_p, share = _choose(some, p["symbols"][group], symbols[rows] % self.members, sloped)
            found[rows] += log_p
            if sloped:
                slopes["symbols"][group] += some.T @ share
                back[rows] += share @ p["symbols"][group, :-1].T
        return found, back

    def slopes_of(self, p: dict[str, np.ndarray], state: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slope of the weights over some steps of all streams, and the state they end in.

        ``before`` and ``after`` are the symbols that each step reads and predicts.
        """
        n, (steps, streams) = self.units, before.shape
        total = np.zeros(self.size, np.float32)
        slopes, kept = self.parts(total), []
        states = np.empty((steps, streams, n), np.float32)
        for t in range(steps):
            state, *rest = self.step(p, state, before[t])
            states[t] = state
            kept.append(rest)
        _, errors = self.predict(p, states.reshape(-1, n), after.ravel(), slopes)
        errors = errors.reshape(states.shape)
        inputs, recurrent = np.empty((2, steps, streams, 3 * n), np.float32)
        carried = np.zeros((streams, n), np.float32)
        for t in reversed(range(steps)):
            earlier, gates, new, candidate = kept[t]
            error = (errors[t] + carried) * (before[t] != END)[:, None]
            update, reset = gates[:, :n], gates[:, n:]
            candidate_error = error * (1 - update) * (1 - new * new)
            inputs[t, :, :n] = error * (earlier - new) * update * (1 - update)
            inputs[t, :, n : 2 * n] = candidate_error * candidate * reset * (1 - reset)
            inputs[t, :, 2 * n :] = candidate_error
            recurrent[t, :, : 2 * n] = inputs[t, :, : 2 * n]
            recurrent[t, :, 2 * n :] = candidate_error * reset
            carried = error * update + recurrent[t] @ p["recurrent"].T
        earlier = np.stack([k[0] for k in kept]).reshape(-1, n)
        slopes["recurrent"] += earlier.T @ recurrent.reshape(-1, 3 * n)
        order = np.argsort(before.ravel().astype(np.int16), kind="stable")
        read = before.ravel()[order]
        first = np.flatnonzero(np.diff(read, prepend=-1))
        slopes["inputs"][read[first]] = np.add.reduceat(inputs.reshape(-1, 3 * n)[order], first)
        return total / before.size, state

    def score(self, weights: np.ndarray, texts: list[np.ndarray], rows: int = 8192) -> np.ndarray:
        """The log-probability of each whole text (symbols, the end included).

        Texts are read side by side, longest first. The state goes on from one
        window of steps to the next; about ``rows`` states are predicted from at once.
        """
        p = self.parts(weights)
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        lengths, symbols = lengths[order], np.concatenate([texts[i] for i in order]).astype(np.int64)
        starts, found = np.cumsum(lengths) - lengths, np.zeros(len(texts))
        running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")  # texts longer than each step
        state, read = np.zeros((len(texts), self.units), np.float32), np.zeros(len(texts), np.int64)
        states, owners, waiting = [], [], 0
        for t, active in enumerate(running.tolist()):
            state = self.step(p, state[:active], read[:active])[0] if t else state[:active]
            read = symbols[starts[:active] + t]
            states.append(state)
            owners.append(np.arange(active))
            waiting += active
            if waiting >= rows or t + 1 == len(running):
                own = np.concatenate(owners)
                at = starts[own] + np.repeat(np.arange(t + 1 - len(states), t + 1), [len(o) for o in owners])
                found += np.bincount(own, self.predict(p, np.concatenate(states), symbols[at])[0], len(texts))
                states, owners, waiting = [], [], 0
        scores = np.empty(len(texts))
        scores[order] = found
        return scores


def _choose(states: np.ndarray, weights: np.ndarray, chosen: np.ndarray, sloped: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probabilities of the chosen columns of a softmax and, if asked for, the slope of its inputs."""
    rows, level = np.arange(len(chosen)), states @ weights
    if np.abs(weights).sum(axis=0).max() > 80:  # states lie between -1 and 1, so that smaller sums are safe for exp
        level -= level.max(axis=1, keepdims=True)
    picked = level[rows, chosen]
    share = np.exp(level, out=level)
    total = share @ np.ones(share.shape[1], share.dtype)
    if not sloped:
        return picked - np.log(total), None
    share *= (1 / total)[:, None]
    share[rows, chosen] -= 1
    return picked - np.log(total), share


class Trainer:
    """Learns from texts as they come, by backpropagation over ``STEPS`` steps at a time."""

    def __init__(self, network: Network, weights: np.ndarray, rate: float = RATE):
        self.network, self.weights, self.rate = network, weights.copy(), rate
        self.slope, self.square = np.zeros((2, network.size), np.float32)
        self.updates = 0

    def learn(self, symbols: np.ndarray, streams: int = STREAMS) -> None:
        """One pass over texts laid end to end, cut into streams that are read side by side."""
        if not len(symbols):
            return
        streams = max(1, min(streams, len(symbols) // (LEAST_UPDATES * STEPS)))
        length = -(-len(symbols) // streams)
        # what the last stream lacks is filled up with ends of texts
        after = np.zeros(streams * length, np.int64)
        after[: len(symbols)] = symbols
        before = np.concatenate([[END], after[:-1]]).reshape(streams, length).T
        after = after.reshape(streams, length).T
        state, p = np.zeros((streams, self.network.units), np.float32), self.network.parts(self.weights)
        for t in range(0, length, STEPS):
            slope, state = self.network.slopes_of(p, state, before[t : t + STEPS], after[t : t + STEPS])
            self._update(slope)

    def _update(self, slope: np.ndarray) -> None:
        self.updates += 1
        self.slope += (1 - MOMENTUM) * (slope - self.slope)
        self.square += (1 - SPREAD) * (slope * slope - self.square)
        rate = self.rate * (1 - SPREAD**self.updates) ** 0.5 / (1 - MOMENTUM**self.updates)
        self.weights -= np.float32(rate) * self.slope / (np.sqrt(self.square) + np.float32(1e-7))


def batches_of(texts: Iterator[np.ndarray], most: int) -> Iterator[list[np.ndarray]]:
    """Texts in lists of about ``most`` symbols."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held
