"""Jobs that read and write a dataset folder: the five stages and the pipelines built on them."""
