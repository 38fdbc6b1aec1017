"""Sales datasets, KPIs and customer analytics for a distributor and online business."""
