"""Load manifests of the wallet-payments vault, one CSV per group of loads."""

from __future__ import annotations

from importlib import resources

from sparkvault.sources.manifest import ManifestRow, parse_manifest


def packaged_manifest(name: str) -> list[ManifestRow]:
    """The rows of a manifest that comes with the package, e.g. ``packaged_manifest("vault")``."""
    return parse_manifest(resources.files(__package__).joinpath(f"{name}_manifest.csv").read_text("utf-8"))
