"""DataFrame transformations: load stamps, feed rules, and skew-resistant joins and scans."""
