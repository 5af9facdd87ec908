"""Disk-health jobs for storage vaults."""

from __future__ import annotations

from collections.abc import Sequence

from vaultpulse.cli import batch, streams
from vaultpulse.cli.commands import run_command


def main(argv: Sequence[str] | None = None) -> None:
    run_command("vaultpulse", __doc__, [batch.commands, streams.commands], argv)
