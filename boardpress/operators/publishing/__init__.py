"""Build and audit pages with embedded data and the manifests that describe them."""
