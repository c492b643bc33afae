-- What each known end code means.
SELECT * FROM (VALUES
    ('ABANDONED', 'menu'), ('ABANDONED_QUEUE', 'queue'), ('ABANDONED_RINGING', 'ringing'),
    ('CALLBACK_REQUESTED', 'callback'), ('CALLED_PARTY_BUSY', 'busy'), ('CALLEE_TERMINATED', 'completed'),
    ('CALLER_TERMINATED', 'completed'), ('CALLER_TRANSFERRED', 'passed'), ('CLOSED_WITHOUT_REPLY', 'unreplied'),
    ('CONFERENCED', 'conference'), ('FORWARDED', 'passed'), ('NETWORK_BUSY', 'busy'), ('NO_ANSWER', 'ringing'),
    ('REPLIED', 'completed'), ('SELF_SERVICE', 'self'), ('SENT', 'completed'), ('SYSTEM_DISCONNECTED', 'system'),
    ('TRANSFERRED', 'passed'), ('UNDEFINED', 'system'), (NULL, 'system')) codes(code, ending)
