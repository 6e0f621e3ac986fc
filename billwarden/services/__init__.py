"""External services called from executors: OCR backends and mail transports."""
