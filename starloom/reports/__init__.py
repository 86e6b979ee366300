"""Business reports on the star schema. Each takes a folder of raw exports or a warehouse."""
