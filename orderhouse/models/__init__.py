"""Models on warehouse data: account linking, segmentation, cancellation risk and demand."""
