"""Storage layer: input tables, the raw archive, record files and the lake that combines them."""
