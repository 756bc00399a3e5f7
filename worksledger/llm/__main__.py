from worksledger.llm.cli import main

main()
