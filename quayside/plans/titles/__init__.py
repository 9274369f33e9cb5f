"""Film recommendations built from cached responses of the related-titles and details services."""
