"""DataFrame-to-DataFrame building blocks of the basket and segmentation jobs."""
