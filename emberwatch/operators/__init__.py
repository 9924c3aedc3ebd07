"""DataFrame transformations for detections and reports, and the skew-safe primitives they are built on."""
