"""Link sessions and their events to issue tracker tasks.

Session starts and prompts produce *offers*, or candidate task links. An explicit marker in a prompt
always sets the session's task; other offers apply only while the session is unlinked. The current
task can therefore be resolved without a replay: use the last marker, falling back to the first offer.
"""
