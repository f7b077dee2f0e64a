from ledgerline.llm import words


def test_last_value_is_held():
    made = []

    @words.held_by_worker
    def model(name):
        made.append(name)
        return object()

    first = model("a")
    assert model("a") is first and model("b") is not first
    model("a")
    assert made == ["a", "b", "a"]


def test_tasks_drop_what_they_do_not_use(spark):
    def counted(_):
        one, two = words.held_by_worker(lambda: "one"), words.held_by_worker(lambda: "two")
        one(), two(), one()
        yield len(words._held)

    for _ in range(3):
        assert set(spark.sparkContext.parallelize(range(8), 8).mapPartitions(counted).collect()) == {2}


def test_models_of_earlier_tasks_are_released(monkeypatch):
    made = []
    model = words.held_by_worker(lambda: made.append(1))
    monkeypatch.setattr(words, "_task", lambda: 1)
    model(), words.release_held(), model()
    assert len(made) == 1
    monkeypatch.setattr(words, "_task", lambda: 2)
    words.release_held()
    assert not words._held
    model()
    assert len(made) == 2
