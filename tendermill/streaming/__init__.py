"""Tables maintained incrementally with Structured Streaming.

A notice can be corrected months after publication, so a watermark could never evict state. These jobs therefore keep
their state in tables rather than a state store, with each micro-batch pre-aggregated and planned adaptively. Every
job stores its checkpoint next to its tables and produces the same result however the input is batched.
"""
