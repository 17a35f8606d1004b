"""Landing-area readers: decoded feeds, JSON-lines files and raw landing text."""
