"""Predictive models trained on the star schema. Each reads a raw export folder or a warehouse."""
