"""Random source histories in which a backfill runs concurrently with writes. All data is synthetic."""

import random
from dataclasses import dataclass, field

from lockstep.model import MAX_KEY, MIN_KEY
from tests.builders import delete, envelope, marker, write

KEYS = [MIN_KEY, -7, *range(0, 60, 3), 2**53 + 1, 2**53 + 2, MAX_KEY - 1, MAX_KEY]
RANGES = [(MIN_KEY, 5), (6, 20), (21, 40), (41, 2**53 + 1), (2**53 + 2, MAX_KEY - 1)]


@dataclass
class History:
    """The final state of the source table, its change log and the rows read by each chunk scan."""

    source: dict
    log: list = field(default_factory=list)
    seen: dict = field(default_factory=dict)

    def commit(self, *changes):
        self.log.append(envelope(f"{-len(self.log) % 97:X}/{len(self.log)}", *changes))


def random_history(seed):
    """Generate a history with a hot key, redelivered transactions and overlapping windows that close in any order."""
    rng = random.Random(seed)
    history = History({key: "initial" for key in KEYS[:-1] if rng.random() < 0.8})
    history.commit(marker("barrier"))
    pending_steps = {chunk: ["low", "scan", "high"] for chunk in RANGES}
    while pending_steps:
        for _ in range(rng.randrange(3)):
            history.commit(
                *(_random_write(rng, history) for _ in range(rng.randint(1, 3)))
            )
        if rng.random() < 0.4:
            history.log.append(rng.choice(history.log))
        chunk = rng.choice(list(pending_steps))
        step = pending_steps[chunk].pop(0)
        if step == "scan":
            history.seen[chunk] = {
                key: owner
                for key, owner in history.source.items()
                if chunk[0] <= key <= chunk[1]
            }
        else:
            history.commit(marker(step, chunk))
        if not pending_steps[chunk]:
            del pending_steps[chunk]
    return history


def _random_write(rng, history):
    key = 9 if rng.random() < 0.3 else rng.choice(KEYS)
    if rng.random() < 0.35:
        history.source.pop(key, None)
        return delete(key)
    history.source[key] = f"owner {rng.randrange(10**6)} "
    return write(key, history.source[key])
