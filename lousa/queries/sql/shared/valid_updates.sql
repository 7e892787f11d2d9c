-- The edits that can be applied, each once.
SELECT DISTINCT *
FROM school_updates
WHERE op IN ('U', 'D') AND co_entidade IS NOT NULL AND changed_at IS NOT NULL
