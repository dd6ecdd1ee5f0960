"""DataFrame transformations. These functions do not publish any output."""
