"""Fault injection for interrupting a job at a specific step."""


def fail_once(monkeypatch, cls: type, method_name: str, on_call: int) -> None:
    """Simulate a crash by raising after call number `on_call` (1-based) of a method completes."""
    original, calls = getattr(cls, method_name), []

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append(call_token := object())
        if calls.index(call_token) + 1 == on_call:
            raise OSError("stopped")
        return result

    monkeypatch.setattr(cls, method_name, wrapper)
