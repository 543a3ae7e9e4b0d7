"""Pipelines that orchestrate the warehouse layers: load, build, gated build and the nightly run."""
