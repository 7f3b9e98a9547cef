"""Declarative table specs and the pipelines that execute them."""
