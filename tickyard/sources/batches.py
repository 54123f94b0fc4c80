"""Micro-batch identifiers that let tables detect replayed writes."""

from dataclasses import dataclass


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch identifier. ``stream_id`` is tied to the stream's checkpoint, so it is stable across restarts.

    ``may_be_repeat`` marks a batch that started before a restart and may already be partially written.
    """

    stream_id: str
    number: int
    may_be_repeat: bool = True

    @property
    def key(self) -> str:
        return f"{self.stream_id}/{self.number}"
