"""Exceptions raised by jobs."""


class StrideLakeError(Exception):
    """Base class for errors that the CLI reports with a message and an exit code."""


class MissingInputError(StrideLakeError):
    """Raised when a required input file or directory does not exist."""


class LayerFailedError(StrideLakeError):
    """Raised when a streaming layer terminates with an error."""

    def __init__(self, layer: str, cause: BaseException):
        super().__init__(f"layer {layer} failed: {cause}")
        self.layer = layer
